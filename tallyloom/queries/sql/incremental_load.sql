WITH lines AS $typed_lines, categories AS (
    SELECT category_name, min(category_id) AS category_id,
           arg_min(category_type, category_id) AS category_type
    FROM dim_category GROUP BY category_name
    UNION ALL
    SELECT DISTINCT category_name,
           (SELECT coalesce(max(category_id), 0) FROM dim_category)
               + dense_rank() OVER (ORDER BY category_name),
           category_type
    FROM lines ANTI JOIN dim_category USING (category_name)
)
SELECT (SELECT coalesce(max(transaction_id), 0) FROM fact_transactions)
           + row_number() OVER (ORDER BY line_id) AS transaction_id,
       date AS date_id, category_id, category_name, c.category_type, description,
       magnitude AS amount, type AS transaction_type, account_id
FROM lines JOIN categories AS c USING (category_name)
