WITH numbered AS (
    SELECT line_id, upload_id, account_id, date, description, category, amount, type,
           row_number() OVER (
               PARTITION BY upload_id, account_id, date, description, category, amount, type
               ORDER BY line_id) AS occurrence
    FROM $good_lines
)
SELECT *, count(*) OVER same AS copies
FROM numbered
WINDOW same AS (PARTITION BY account_id, date, description, category, amount, type, occurrence)
QUALIFY line_id = min(line_id) OVER same
