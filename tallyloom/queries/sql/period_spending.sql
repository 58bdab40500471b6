WITH spending AS (
    SELECT category_name, sum(amount) AS total_spent
    FROM $period_facts JOIN dim_category USING (category_id)
    WHERE transaction_type = 'debit'
      AND category_name IN (SELECT category_name FROM dim_category WHERE category_type = 'expense')
    GROUP BY category_name
)
SELECT *, total_spent / nullif(sum(total_spent) OVER (), 0) AS share,
       format('{}  ₹{:,.0f}', category_name, total_spent::DOUBLE) AS label
FROM spending
ORDER BY total_spent DESC NULLS LAST, category_name
