WITH lines AS $typed_lines, grown_categories AS (
    SELECT category_id, category_name FROM dim_category
    UNION ALL
    SELECT DISTINCT (SELECT coalesce(max(category_id), 0) FROM dim_category)
                        + dense_rank() OVER (ORDER BY category_name),
           category_name
    FROM lines ANTI JOIN dim_category USING (category_name)
), staged AS (
    SELECT 'stored' AS stage, date_id, category_name, amount, transaction_type AS type
    FROM fact_transactions LEFT JOIN dim_category USING (category_id)
    UNION ALL
    SELECT 'corrected', date_id, category_name, amount, transaction_type
    FROM $edited_facts LEFT JOIN dim_category USING (category_id)
    UNION ALL
    SELECT 'loaded', date_id, category_name, amount, transaction_type
    FROM $edited_facts LEFT JOIN grown_categories USING (category_id)
    UNION ALL
    SELECT 'loaded', date, category_name, magnitude, type FROM lines
    UNION ALL
    SELECT 'refreshed', date, category_name, magnitude, type FROM $accepted_lines
), f AS (
    SELECT *, if(type = 'credit', amount, 0) AS credited, if(type = 'debit', amount, 0) AS debited
    FROM staged
)
SELECT stage, 'kpi' AS report, 'all' AS label, sum(credited) AS total_income,
       sum(debited) AS total_expenses, sum(credited) - sum(debited) AS net_savings,
       count(type) AS total_transactions
FROM unnest(['stored', 'corrected', 'loaded', 'refreshed']) AS stages(stage)
LEFT JOIN f USING (stage) GROUP BY stage
UNION ALL
SELECT stage, 'monthly', strftime(date_id, '%Y-%m'), sum(credited), sum(debited),
       sum(credited) - sum(debited), NULL
FROM f GROUP BY ALL
UNION ALL
SELECT stage, 'spending', category_name, NULL, sum(amount), NULL, NULL
FROM f WHERE type = 'debit' AND category_name IS NOT NULL GROUP BY ALL
