SELECT row_number() OVER (ORDER BY line_id) AS transaction_id,
       date AS date_id,
       dense_rank() OVER (ORDER BY category_name) AS category_id,
       description, magnitude AS amount, type AS transaction_type, account_id
FROM $good_lines
