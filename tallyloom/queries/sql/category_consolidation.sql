WITH targets AS (
    SELECT c.*, m.category AS target, m.category_type AS target_type
    FROM dim_category AS c
    LEFT JOIN LATERAL (
        -- levenshtein counts bytes, so every letter beyond ASCII is first made a single one.
        SELECT *, levenshtein(regexp_replace(lower(c.category_name), '[^\x00-\x7f]', '?', 'g'),
                              lower(m.category)) AS distance
        FROM category_master AS m WHERE distance <= 2
        ORDER BY m.category <> c.category_name, distance, m.category LIMIT 1
    ) AS m ON true
), merged AS (
    SELECT category_id AS old_id,
           if(target IS NULL, category_id, first(category_id) OVER (
               PARTITION BY target ORDER BY category_name <> target, category_id
           )) AS new_id,
           coalesce(target, category_name) AS category_name,
           coalesce(target_type, category_type) AS category_type
    FROM targets
)
SELECT transaction_id, category_id AS old_category_id, coalesce(new_id, category_id) AS category_id,
       category_name, category_type, amount, transaction_type
FROM fact_transactions LEFT JOIN merged ON category_id = old_id
