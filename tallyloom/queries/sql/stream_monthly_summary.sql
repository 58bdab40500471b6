SELECT strftime(date, '%Y-%m') AS month,
       coalesce(sum(magnitude) FILTER (type = 'credit'), 0) AS total_income,
       coalesce(sum(magnitude) FILTER (type = 'debit'), 0) AS total_expenses,
       total_income - total_expenses AS net_savings, count(*) AS transactions
FROM $good_lines
GROUP BY month
