WITH figures AS (
    SELECT request_id, sum(credited) AS income, count(*) AS facts
    FROM $covered_facts
    GROUP BY request_id
), scoped AS (
    SELECT unnest([account_id, NULL]) AS scope, date_id, credited FROM $facts
)
SELECT request_id, if(facts IS NULL, 'no_transactions', 'no_income') AS hint,
       (SELECT min(date_id) FROM scoped WHERE scope IS NOT DISTINCT FROM account_id) AS first_day,
       (SELECT max(date_id) FROM scoped WHERE scope IS NOT DISTINCT FROM account_id) AS last_day,
       (SELECT day(date_id) FROM scoped WHERE scope IS NOT DISTINCT FROM account_id AND credited > 0
        GROUP BY 1 ORDER BY sum(credited) DESC, 1 LIMIT 1) AS usual_payday
FROM report_requests LEFT JOIN figures USING (request_id)
WHERE (start_date > end_date) IS NOT TRUE AND (facts IS NULL OR income = 0)
