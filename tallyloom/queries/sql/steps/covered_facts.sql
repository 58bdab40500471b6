-- Each request paired with every fact that it covers.
SELECT r.request_id, r.categories, r.list_category, r.direction, f.*
FROM (
    SELECT * FROM report_requests WHERE account_id IS NOT NULL
    UNION ALL BY NAME
    SELECT * REPLACE (
        unnest((SELECT list(DISTINCT account_id) FROM fact_transactions)) AS account_id)
    FROM report_requests WHERE report_requests.account_id IS NULL
) AS r
JOIN $facts AS f USING (account_id)
WHERE f.date_id BETWEEN coalesce(r.start_date, f.date_id) AND coalesce(r.end_date, f.date_id)
