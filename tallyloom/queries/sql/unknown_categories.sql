WITH unknown AS (
    SELECT category, count(*) AS line_count, count(DISTINCT account_id) AS accounts,
           coalesce(sum(magnitude), 0) AS total_amount
    FROM $good_lines ANTI JOIN category_master USING (category)
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT * FROM unknown AS u
LEFT JOIN LATERAL (
    -- levenshtein counts bytes, so every letter beyond ASCII is first made a single one.
    SELECT m.category AS suggestion,
           levenshtein(regexp_replace(lower(u.category), '[^\x00-\x7f]', '?', 'g'),
                       lower(m.category)) AS distance
    FROM category_master AS m WHERE distance <= 2 ORDER BY distance, suggestion LIMIT 1
) ON true
