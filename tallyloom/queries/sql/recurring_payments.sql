WITH days AS (
    SELECT * FROM $facts WHERE payee IS NOT NULL AND amount IS NOT NULL
    QUALIFY transaction_id
        = min(transaction_id) OVER (PARTITION BY account_id, payee, transaction_type, date_id)
), gaps AS (
    SELECT *, date_id - lag(date_id) OVER (
                  PARTITION BY account_id, payee, transaction_type ORDER BY date_id) AS gap
    FROM days
)
SELECT account_id, payee, transaction_type, count(*) AS payments,
       min(date_id) AS first_day, max(date_id) AS last_day,
       arg_min(amount, date_id) AS first_amount, arg_max(amount, date_id) AS last_amount,
       (last_day + INTERVAL 1 MONTH)::DATE AS next_due
FROM gaps
GROUP BY account_id, payee, transaction_type
HAVING payments >= 4 AND count(*) FILTER (gap BETWEEN 26 AND 35) >= 0.75 * count(gap)
