SELECT DISTINCT date AS date_id, year(date) AS year, month(date) AS month,
       monthname(date) AS month_name, quarter(date) AS quarter, day(date) AS day,
       dayname(date) AS weekday
FROM $good_lines
ORDER BY date_id
