-- The facts of the default report period.
SELECT * FROM $facts WHERE date_id BETWEEN DATE '2023-03-15' AND DATE '2024-02-10'
