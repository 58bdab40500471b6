WITH figures AS (
    SELECT request_id, sum(credited) AS income, sum(debited) AS expenses, count(*) AS facts
    FROM $covered_facts
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN start_date > end_date THEN 'invalid_range'
            WHEN facts IS NULL THEN 'empty' ELSE 'ok' END AS status,
       income, expenses, income - expenses AS savings,
       if(status = 'empty', 0, facts) AS txns
FROM report_requests LEFT JOIN figures USING (request_id)
