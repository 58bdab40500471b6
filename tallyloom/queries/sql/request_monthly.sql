SELECT request_id, ym, strftime(date_id, '%b %Y') AS label,
       sum(credited) AS income, sum(debited) AS expenses
FROM $covered_facts
GROUP BY ALL
