SELECT sum(credited) AS total_income, sum(debited) AS total_expenses,
       total_income - total_expenses AS net_savings, count(*) AS total_transactions
FROM $facts
