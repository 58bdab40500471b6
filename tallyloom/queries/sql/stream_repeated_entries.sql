SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, account_id, date, amount,
       count(*) AS line_count, count(DISTINCT upload_id) AS uploads
FROM $good_lines
GROUP BY account_id, date, description, category, amount, type
HAVING uploads > 1
