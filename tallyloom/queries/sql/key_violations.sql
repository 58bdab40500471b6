WITH keys (table_name, key) AS (
    SELECT 'staged_categories', category_id::VARCHAR FROM staged_categories
    UNION ALL SELECT 'staged_dates', date_id::VARCHAR FROM staged_dates
    UNION ALL SELECT 'staged_facts', transaction_id::VARCHAR FROM staged_facts
)
SELECT table_name, if(key IS NULL, 'null_key', 'duplicate_key') AS rule,
       coalesce(key, 'null') AS key_value, count(*) AS row_count
FROM keys GROUP BY table_name, key HAVING key IS NULL OR count(*) > 1
UNION ALL
SELECT 'staged_categories', 'null_name', coalesce(category_id::VARCHAR, 'null'), count(*)
FROM staged_categories WHERE category_name IS NULL GROUP BY category_id
UNION ALL
SELECT 'staged_categories', 'null_type', coalesce(category_id::VARCHAR, 'null'), count(*)
FROM staged_categories WHERE category_type IS NULL GROUP BY category_id
