WITH running AS (
    SELECT transaction_id, account_id, amount,
           sum(amount) OVER (ORDER BY transaction_id) AS cumulative_amount
    FROM fact_transactions WHERE transaction_type = 'debit' AND amount > 0
), points AS (
    SELECT unnest(generate_series(50000, ceil(sum(amount))::BIGINT, 100000)) AS point FROM running
)
SELECT running.*, count(*) AS hits
FROM running JOIN points ON point > cumulative_amount - amount AND point <= cumulative_amount
GROUP BY ALL
