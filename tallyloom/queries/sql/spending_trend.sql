WITH points AS (
    SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY month) - 1 AS x,
           expenses::DOUBLE AS y
    FROM $account_months
)
SELECT account_id, count(*) AS months, avg(y) AS mean_expenses, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM points
GROUP BY account_id
HAVING months >= 3
