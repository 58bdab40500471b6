SELECT upload_id, count(*) AS line_count,
       count(*) FILTER (null_date) AS null_dates,
       count(*) FILTER (bad_date) AS bad_dates,
       count(*) FILTER (bad_amount) AS bad_amounts,
       count(*) FILTER (bad_type) AS bad_types,
       count(*) FILTER (NOT is_good) AS faulty_lines,
       min(line_id) FILTER (NOT is_good) AS first_faulty_line,
       bool_and(is_good) AS accepted
FROM $assessed_lines
GROUP BY upload_id
