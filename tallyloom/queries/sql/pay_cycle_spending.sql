WITH cycles AS (
    SELECT account_id, date_id AS payday,
           lead(date_id) OVER (PARTITION BY account_id ORDER BY date_id) AS next_payday,
           coalesce(sum(amount), 0) AS pay
    FROM fact_transactions JOIN dim_category USING (category_id)
    WHERE transaction_type = 'credit' AND category_type = 'income'
    GROUP BY account_id, date_id
), spending AS (
    SELECT c.*, f.date_id, f.amount,
           sum(f.amount) OVER (PARTITION BY c.account_id, payday ORDER BY f.date_id) AS so_far
    FROM cycles AS c
    LEFT JOIN fact_transactions AS f
        ON f.account_id = c.account_id AND f.transaction_type = 'debit'
       AND f.date_id >= payday AND f.date_id < coalesce(next_payday, DATE 'infinity')
)
SELECT account_id, payday, next_payday, pay, count(date_id) AS debits,
       coalesce(sum(amount), 0) AS spent, min(date_id) FILTER (so_far > pay) AS run_out_day
FROM spending
GROUP BY ALL
