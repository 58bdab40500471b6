WITH windows AS (
    SELECT (received_at::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start, is_good
    FROM $assessed_lines
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS line_count,
       count(*) FILTER (NOT is_good) AS faulty_lines, faulty_lines / line_count AS fault_rate
FROM windows
GROUP BY window_start
