SELECT row_number() OVER (ORDER BY category_name) AS category_id, category_name, category_type
FROM (SELECT DISTINCT category_name, category_type FROM $typed_lines)
