WITH lines AS $assessed_lines
SELECT line_id, 'null_date' AS rule, upload_id, raw_date AS raw_value, description
FROM lines WHERE null_date
UNION ALL
SELECT line_id, 'bad_date', upload_id, raw_date, description FROM lines WHERE bad_date
UNION ALL
SELECT line_id, 'bad_amount', upload_id, raw_amount, description FROM lines WHERE bad_amount
UNION ALL
SELECT line_id, 'bad_type', upload_id, raw_type, description FROM lines WHERE bad_type
