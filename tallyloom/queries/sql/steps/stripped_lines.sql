-- The raw lines, with each field's text stripped of Unicode white space and blank as null.
SELECT *,
       nullif(regexp_replace(
           COLUMNS('^(date|description|category|amount|type)$'),
           '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'), '') AS "\1_text"
FROM ledger_lines
