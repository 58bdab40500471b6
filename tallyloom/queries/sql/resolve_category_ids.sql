SELECT line_id, category_name, category_type,
       (SELECT min(category_id) FROM dim_category AS c WHERE c.category_name = l.category_name)
           AS category_id
FROM $typed_lines AS l
