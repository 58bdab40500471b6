WITH periods AS (
    SELECT unnest(['month', 'quarter', 'year', 'all']) AS level,
           unnest([printf('%04d-%02d', year, month), printf('%04d-Q%d', year, quarter),
                   printf('%04d', year), 'all']) AS period,
           credited, debited
    FROM $facts JOIN dim_date USING (date_id)
)
SELECT level, period, coalesce(sum(credited), 0) AS total_income,
       coalesce(sum(debited), 0) AS total_expenses, total_income - total_expenses AS net_savings,
       count(*) AS transactions
FROM periods
GROUP BY level, period
