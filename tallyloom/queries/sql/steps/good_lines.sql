-- The good lines, with the values that they have as facts.
SELECT line_id, upload_id, account_id, received_at, date, description, category, amount, type,
       abs(amount) AS magnitude,
       coalesce(category, 'Other') AS category_name
FROM $assessed_lines
WHERE is_good
