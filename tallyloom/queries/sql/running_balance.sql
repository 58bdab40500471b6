SELECT transaction_id, account_id, date_id, coalesce(credited - debited, 0) AS signed_amount,
       sum(signed_amount) OVER (PARTITION BY account_id ORDER BY date_id, transaction_id) AS balance
FROM $facts
