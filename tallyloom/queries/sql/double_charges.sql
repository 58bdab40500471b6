SELECT transaction_id, lag(transaction_id) OVER same AS previous_id, account_id, payee, date_id,
       amount, date_id - lag(date_id) OVER same AS days_apart
FROM $facts
WHERE transaction_type = 'debit' AND payee IS NOT NULL AND amount > 0
WINDOW same AS (PARTITION BY account_id, payee, amount ORDER BY date_id, transaction_id)
QUALIFY days_apart <= 3
