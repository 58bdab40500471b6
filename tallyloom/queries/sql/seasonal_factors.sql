WITH RECURSIVE observed AS (
    SELECT category_id, account_id, ym, month(date_id) AS month_of_year,
           sum(amount)::DOUBLE AS spent
    FROM $facts
    WHERE transaction_type = 'debit' AND amount > 0 AND category_id IS NOT NULL
    GROUP BY ALL
), fitted AS (
    SELECT 0 AS pass, category_id, month_of_year, count(*) AS observations, 1::DOUBLE AS factor
    FROM observed GROUP BY ALL
    UNION ALL
    SELECT pass + 1, category_id, month_of_year, observations,
           unscaled / avg(unscaled) OVER (PARTITION BY category_id)
    FROM (
        SELECT pass, category_id, month_of_year, observations, sum(spent) / sum(level) AS unscaled
        FROM (
            SELECT *, sum(spent) OVER account / sum(factor) OVER account AS level
            FROM observed JOIN fitted USING (category_id, month_of_year)
            WHERE pass < 10
            WINDOW account AS (PARTITION BY category_id, account_id)
        )
        GROUP BY ALL
    )
)
SELECT * EXCLUDE (pass) FROM fitted WHERE pass = 10
