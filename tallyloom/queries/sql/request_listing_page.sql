SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY date_id DESC, transaction_id) AS row_no,
       count(*) OVER (PARTITION BY request_id) AS match_count,
       transaction_id, date_id, description, category_name, amount, transaction_type
FROM $covered_facts JOIN dim_category USING (category_id)
WHERE coalesce(list_category, 'All') IN ('All', category_name)
  AND transaction_type = CASE direction WHEN 'Income' THEN 'credit' WHEN 'Expenses' THEN 'debit'
                                        ELSE transaction_type END
QUALIFY row_no <= 20
