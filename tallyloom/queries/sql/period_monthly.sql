SELECT ym, year(date_id) AS yr, month(date_id) AS mo, sum(credited) AS income,
       sum(debited) AS expenses, strftime(date_id, '%b %Y') AS label
FROM $period_facts
GROUP BY ALL
ORDER BY ym
