-- Stored tables have unique keys and their required values, so only orphans can be found.
SELECT 'dim_category' AS table_name, count(*) AS row_count, 0 AS bad_rows FROM dim_category
UNION ALL
SELECT 'dim_date', count(*), 0 FROM dim_date
UNION ALL
SELECT 'fact_transactions', count(*), count(*) FILTER (
    date_id NOT IN (SELECT date_id FROM dim_date)
    OR (category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dim_category)))
FROM fact_transactions
