SELECT account_id, year(date_id) AS year, category_name,
       coalesce(sum(amount) FILTER (month(date_id) = 1), 0) AS m01,
       coalesce(sum(amount) FILTER (month(date_id) = 2), 0) AS m02,
       coalesce(sum(amount) FILTER (month(date_id) = 3), 0) AS m03,
       coalesce(sum(amount) FILTER (month(date_id) = 4), 0) AS m04,
       coalesce(sum(amount) FILTER (month(date_id) = 5), 0) AS m05,
       coalesce(sum(amount) FILTER (month(date_id) = 6), 0) AS m06,
       coalesce(sum(amount) FILTER (month(date_id) = 7), 0) AS m07,
       coalesce(sum(amount) FILTER (month(date_id) = 8), 0) AS m08,
       coalesce(sum(amount) FILTER (month(date_id) = 9), 0) AS m09,
       coalesce(sum(amount) FILTER (month(date_id) = 10), 0) AS m10,
       coalesce(sum(amount) FILTER (month(date_id) = 11), 0) AS m11,
       coalesce(sum(amount) FILTER (month(date_id) = 12), 0) AS m12,
       coalesce(sum(amount), 0) AS year_total
FROM $named_debits
GROUP BY ALL
