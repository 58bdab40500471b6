SELECT account_id, strftime(date, '%Y-%m') AS month, category_name, category_type,
       count(*) AS debits, coalesce(sum(magnitude), 0) AS total_spent
FROM $typed_lines WHERE type = 'debit'
GROUP BY ALL
