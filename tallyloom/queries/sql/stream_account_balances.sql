SELECT account_id, count(*) OVER account AS transactions,
       coalesce(sum(if(type = 'credit', magnitude, -magnitude)) OVER account, 0) AS balance,
       line_id AS last_line_id, date AS last_day, description AS last_description
FROM $good_lines
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (account ORDER BY date DESC, line_id DESC) = 1
