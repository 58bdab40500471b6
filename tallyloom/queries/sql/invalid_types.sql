SELECT line_id, date, description, type FROM $assessed_lines WHERE bad_type
