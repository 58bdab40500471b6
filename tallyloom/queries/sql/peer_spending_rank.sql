WITH spending AS (
    SELECT account_id, year(date_id) AS year, category_name, coalesce(sum(amount), 0) AS spent
    FROM $named_debits
    GROUP BY ALL
)
SELECT *, count(*) OVER field AS peers, quantile_disc(spent, 0.5) OVER field AS peer_median,
       percent_rank() OVER (field ORDER BY spent) AS share_below
FROM spending
WINDOW field AS (PARTITION BY year, category_name)
