WITH centred AS (
    SELECT transaction_id, account_id, category_id, amount,
           quantile_disc(amount, 0.5) OVER (PARTITION BY account_id, category_id) AS median_amount
    FROM fact_transactions
    WHERE transaction_type = 'debit' AND amount IS NOT NULL AND category_id IS NOT NULL
)
SELECT *, quantile_disc(abs(amount - median_amount), 0.5) OVER habit AS median_deviation
FROM centred
WINDOW habit AS (PARTITION BY account_id, category_id)
QUALIFY count(*) OVER habit >= 10 AND median_deviation > 0
    AND amount > median_amount + 10 * median_deviation
