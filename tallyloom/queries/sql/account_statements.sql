SELECT account_id, month, transactions,
       sum(income - expenses) OVER so_far - (income - expenses) AS opening_balance,
       income, expenses,
       sum(income - expenses) OVER so_far AS closing_balance
FROM $account_months
WINDOW so_far AS (PARTITION BY account_id ORDER BY month)
