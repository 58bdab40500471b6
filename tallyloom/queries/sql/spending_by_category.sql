SELECT category_name, sum(amount) AS total_spent
FROM $named_debits
GROUP BY category_name
ORDER BY total_spent DESC NULLS LAST, category_name
