-- The good lines, with the type of their category.
SELECT l.*, coalesce(m.category_type, 'expense') AS category_type
FROM $good_lines AS l
LEFT JOIN category_master AS m ON m.category = l.category_name
