-- The stored facts, with their month, their payee and what they add to income and expenses.
SELECT *,
       strftime(date_id, '%Y-%m') AS ym,
       CASE WHEN transaction_type = 'credit' THEN amount ELSE 0 END AS credited,
       CASE WHEN transaction_type = 'debit' THEN amount ELSE 0 END AS debited,
       nullif(trim(regexp_replace(
           lower(split_part(description, '#', 1)), '[\t-\r\x85\p{Z}]+', ' ', 'g')), '') AS payee
FROM fact_transactions
