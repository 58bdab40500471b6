WITH RECURSIVE purchases AS (
    SELECT account_id, category_id, amount, (amount * 100)::HUGEINT AS cents
    FROM fact_transactions
    WHERE transaction_type = 'debit' AND amount IS NOT NULL AND category_id IS NOT NULL
), ceilings AS (
    -- The largest amount that is left in a group after each removal.
    SELECT account_id, category_id, max(cents) AS ceiling FROM purchases GROUP BY ALL
    UNION
    SELECT account_id, category_id, max(cents)
    FROM (
        SELECT *, count(*) OVER habit AS n, sum(cents) OVER habit AS total,
               sum(cents * cents) OVER habit AS squares, n * cents - total AS excess
        FROM purchases JOIN ceilings USING (account_id, category_id)
        WHERE cents <= ceiling
        WINDOW habit AS (PARTITION BY account_id, category_id)
    )
    WHERE excess <= 0 OR excess * excess <= 9 * (n * squares - total * total)
    GROUP BY ALL
)
SELECT account_id, category_id,
       count(*) FILTER (cents <= ceiling) AS usual_debits,
       sum(amount) FILTER (cents <= ceiling) AS usual_total,
       usual_total / usual_debits AS usual_mean,
       count(*) - usual_debits AS one_off_debits,
       sum(amount) - usual_total AS one_off_total
FROM purchases
JOIN (SELECT account_id, category_id, min(ceiling) AS ceiling FROM ceilings GROUP BY ALL)
    USING (account_id, category_id)
GROUP BY account_id, category_id
