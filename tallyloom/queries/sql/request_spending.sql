WITH spending AS (
    SELECT request_id, category_name, sum(amount) AS total_spent
    FROM $covered_facts JOIN dim_category USING (category_id)
    WHERE transaction_type = 'debit' AND (len(categories) = 0 OR list_contains(coalesce(
        categories, (SELECT list(category_name) FROM dim_category WHERE category_type = 'expense')
    ), category_name))
    GROUP BY ALL
)
SELECT *, total_spent / nullif(sum(total_spent) OVER (PARTITION BY request_id), 0) AS share
FROM spending
