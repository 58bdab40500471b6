WITH listings (place, listing, only_type, only_category) AS (
    VALUES (1, 'all', NULL, NULL),
           (2, 'income', 'credit', NULL),
           (3, 'food_expenses', 'debit', 'Food')
)
SELECT listing, transaction_id, strftime(date_id, '%d %b %Y') AS date, description,
       category_name AS category,
       format('{}₹{:,.0f}', if(transaction_type = 'credit', '+', '-'), amount::DOUBLE) AS amount
FROM $period_facts
JOIN dim_category USING (category_id)
JOIN listings ON transaction_type = coalesce(only_type, transaction_type)
             AND category_name = coalesce(only_category, category_name)
ORDER BY place, date_id DESC, transaction_id
