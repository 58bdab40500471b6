WITH months AS (
    SELECT category_name, ym, date_trunc('month', date_id) AS first_day,
           coalesce(sum(amount), 0) AS spent
    FROM $named_debits
    GROUP BY ALL
)
SELECT now.category_name, now.ym AS month, now.spent,
       m.spent AS previous_month, y.spent AS previous_year,
       (now.spent - m.spent) / nullif(m.spent, 0) AS month_growth,
       (now.spent - y.spent) / nullif(y.spent, 0) AS year_growth,
       sum(now.spent) OVER (PARTITION BY now.category_name, year(now.first_day) ORDER BY now.ym)
           AS year_to_date
FROM months AS now
LEFT JOIN months AS m
    ON m.category_name = now.category_name AND m.first_day = now.first_day - INTERVAL 1 MONTH
LEFT JOIN months AS y
    ON y.category_name = now.category_name AND y.first_day = now.first_day - INTERVAL 1 YEAR
