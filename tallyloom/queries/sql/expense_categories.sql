SELECT category_name FROM dim_category WHERE category_type = 'expense' ORDER BY category_name
