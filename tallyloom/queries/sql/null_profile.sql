SELECT column_name, count(*) AS null_count
FROM (SELECT * EXCLUDE (line_id, upload_id, account_id, received_at) FROM ledger_lines)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
WHERE text IS NULL OR regexp_full_match(text, '[\t-\r\x85\p{Z}]*')
GROUP BY column_name
