-- The debits that have a category, with its name and type.
SELECT * FROM $facts JOIN dim_category USING (category_id) WHERE transaction_type = 'debit'
