SELECT type, count(*) AS row_count FROM $good_lines GROUP BY type ORDER BY row_count DESC, type
