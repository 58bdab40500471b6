WITH categories AS (
    SELECT * FROM staged_categories
    QUALIFY count(category_id) OVER (PARTITION BY category_id) = 1
        AND category_name IS NOT NULL AND category_type IS NOT NULL
), dates AS (
    SELECT * FROM staged_dates QUALIFY count(date_id) OVER (PARTITION BY date_id) = 1
), keyed AS (
    SELECT * FROM staged_facts QUALIFY count(transaction_id) OVER (PARTITION BY transaction_id) = 1
), sizes (table_name, stored, staged, not_bad, sound) AS (
    SELECT 'dim_category', (SELECT count(*) FROM dim_category),
           (SELECT count(*) FROM staged_categories), count(*), count(*) FROM categories
    UNION ALL
    SELECT 'dim_date', (SELECT count(*) FROM dim_date),
           (SELECT count(*) FROM staged_dates), count(*), count(*) FROM dates
    UNION ALL
    SELECT 'fact_transactions', (SELECT count(*) FROM fact_transactions),
           (SELECT count(*) FROM staged_facts),
           count(*) FILTER (
               (date_id IS NULL OR date_id IN (SELECT date_id FROM staged_dates)) AND
               (category_id IS NULL OR category_id IN (SELECT category_id FROM staged_categories))),
           count(*) FILTER (
               (date_id IS NULL OR date_id IN (SELECT date_id FROM dates)) AND
               (category_id IS NULL OR category_id IN (SELECT category_id FROM categories)))
    FROM keyed
)
SELECT 1 AS attempt, table_name, staged AS rows_offered, staged - not_bad AS bad_rows,
       bool_and(staged = not_bad) OVER () AS replaced, if(replaced, staged, stored) AS rows_after
FROM sizes
UNION ALL
SELECT 2, table_name, sound, 0, true, sound FROM sizes
