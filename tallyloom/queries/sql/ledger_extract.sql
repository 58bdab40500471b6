SELECT line_id, upload_id, account_id, date, description, category, amount, type FROM $good_lines
