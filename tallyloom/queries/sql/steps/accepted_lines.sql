-- The lines of the uploads that have no fault.
SELECT * FROM $typed_lines
WHERE upload_id NOT IN (SELECT upload_id FROM $assessed_lines WHERE NOT is_good)
