-- Every month from each account's first to its last, quiet ones included.
WITH spans AS (
    SELECT account_id, unnest(generate_series(
               date_trunc('month', min(date_id)), max(date_id), INTERVAL 1 MONTH)) AS first_day
    FROM fact_transactions
    GROUP BY account_id
)
SELECT s.account_id, strftime(first_day, '%Y-%m') AS month,
       count(transaction_id) AS transactions,
       coalesce(sum(credited), 0) AS income,
       coalesce(sum(debited), 0) AS expenses
FROM spans AS s
LEFT JOIN $facts AS f ON f.account_id = s.account_id AND f.ym = strftime(first_day, '%Y-%m')
GROUP BY ALL
