WITH spending AS (
    SELECT category_name, weekday, count(*) AS debits, coalesce(sum(amount), 0) AS total_spent
    FROM $named_debits JOIN dim_date USING (date_id)
    GROUP BY ALL
)
SELECT *,
       total_spent / (SELECT count(*) FROM dim_date AS d WHERE d.weekday = s.weekday)
           AS spent_per_day,
       total_spent / nullif(sum(total_spent) OVER (PARTITION BY category_name), 0) AS share
FROM spending AS s
