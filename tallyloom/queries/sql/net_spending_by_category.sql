-- Debits open and credits close, like brackets, so the two of a pair stand at the same level.
WITH moves AS (
    SELECT *, transaction_type = 'credit' AS is_credit,
           sum(if(transaction_type = 'credit', -1, 1)) OVER (
               PARTITION BY account_id, payee, amount
               ORDER BY date_id, transaction_type DESC, transaction_id
           ) + (transaction_type = 'credit')::INT AS level
    FROM $facts WHERE amount > 0 AND payee IS NOT NULL
), refunded_ids AS (
    SELECT transaction_id FROM moves
    WINDOW pairs AS (
        PARTITION BY account_id, payee, amount, level ORDER BY date_id, is_credit, transaction_id
    )
    QUALIFY NOT is_credit AND lead(date_id) OVER pairs - date_id <= 30
), debits AS (
    SELECT *, transaction_id IN (FROM refunded_ids) AS is_refunded FROM $named_debits
)
SELECT category_name, coalesce(sum(amount), 0) AS total_spent,
       count(*) FILTER (is_refunded) AS refunded_debits,
       coalesce(sum(amount) FILTER (is_refunded), 0) AS refunded,
       total_spent - refunded AS net_spent
FROM debits
GROUP BY category_name
