WITH months AS (
    SELECT *, count(*) FILTER (expenses <= income) OVER (PARTITION BY account_id ORDER BY month)
              AS breaks
    FROM $account_months
)
SELECT account_id, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       sum(expenses - income) AS shortfall
FROM months WHERE expenses > income
GROUP BY account_id, breaks
