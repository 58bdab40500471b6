WITH days AS (
    SELECT account_id, date_id, coalesce(sum(amount), 0) AS spent
    FROM fact_transactions WHERE transaction_type = 'debit'
    GROUP BY ALL
)
SELECT now.account_id, now.date_id, now.spent,
       sum(past.spent) FILTER (now.date_id - past.date_id < 7) AS spent_7d,
       sum(past.spent) AS spent_30d
FROM days AS now
JOIN days AS past
    ON past.account_id = now.account_id AND now.date_id - past.date_id BETWEEN 0 AND 29
GROUP BY ALL
