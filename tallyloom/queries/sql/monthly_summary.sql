SELECT ym AS month, sum(credited) AS total_income, sum(debited) AS total_expenses,
       total_income - total_expenses AS net_savings
FROM $facts
GROUP BY ym
ORDER BY ym
