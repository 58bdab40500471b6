SELECT min(date_id) AS mn, max(date_id) AS mx,
       date_trunc('month', mn)::DATE AS default_start, mx AS default_end
FROM fact_transactions
