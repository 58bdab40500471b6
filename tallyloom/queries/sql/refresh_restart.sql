SELECT unnest(['before', 'stopped']) AS stage,
       (SELECT count(*) FROM dim_category) AS category_rows,
       (SELECT count(*) FROM dim_date) AS date_rows,
       count(*) AS fact_rows,
       coalesce(sum(credited), 0) AS total_income,
       coalesce(sum(debited), 0) AS total_expenses
FROM $facts
UNION ALL
SELECT 'restarted', count(DISTINCT category_name), count(DISTINCT date), count(*),
       coalesce(sum(magnitude) FILTER (type = 'credit'), 0),
       coalesce(sum(magnitude) FILTER (type = 'debit'), 0)
FROM $accepted_lines
