WITH sides AS (
    SELECT *, -1 AS side FROM fact_transactions
    UNION ALL BY NAME
    SELECT *, 1 AS side FROM $edited_facts
)
SELECT strftime(date_id, '%Y-%m') AS month,
       coalesce(sum(amount) FILTER (side = 1 AND transaction_type = 'credit'), 0) AS total_income,
       coalesce(sum(amount) FILTER (side = 1 AND transaction_type = 'debit'), 0) AS total_expenses,
       count(*) FILTER (side = 1) AS transactions,
       coalesce(sum(side * amount) FILTER (transaction_type = 'credit'), 0) AS income_change,
       coalesce(sum(side * amount) FILTER (transaction_type = 'debit'), 0) AS expenses_change,
       sum(side)::BIGINT AS transactions_change
FROM sides
GROUP BY month
