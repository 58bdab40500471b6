SELECT transaction_id, batch_id, 'missing_date' AS rule, date_id::VARCHAR AS missing_key
FROM staged_facts ANTI JOIN staged_dates USING (date_id)
WHERE date_id IS NOT NULL
UNION ALL
SELECT transaction_id, batch_id, 'missing_category', category_id::VARCHAR
FROM staged_facts ANTI JOIN staged_categories USING (category_id)
WHERE category_id IS NOT NULL
