WITH arrivals AS (
    SELECT strftime(date, '%Y-%m') AS month, date_diff('month', date, received_at) AS months_late,
           count(*) AS line_count, coalesce(sum(magnitude) FILTER (type = 'debit'), 0) AS expenses
    FROM $good_lines
    GROUP BY ALL
)
SELECT *, sum(expenses) OVER (PARTITION BY month ORDER BY months_late) AS expenses_so_far,
       expenses_so_far / nullif(sum(expenses) OVER (PARTITION BY month), 0) AS share_known
FROM arrivals
