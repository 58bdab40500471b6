-- Each credit with the one debit that it refunds.
WITH moves AS (SELECT * FROM $facts WHERE amount > 0)
SELECT c.transaction_id AS credit_id, d.transaction_id AS debit_id, account_id, payee, amount,
       c.date_id - d.date_id AS days_after
FROM moves AS c JOIN moves AS d USING (account_id, payee, amount)
WHERE c.transaction_type = 'credit' AND d.transaction_type = 'debit' AND days_after BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY credit_id ORDER BY days_after, debit_id DESC) = 1
