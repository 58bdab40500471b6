WITH takings AS (
    SELECT category_name, payee, coalesce(sum(amount), 0) AS total_spent, count(*) AS debits,
           count(DISTINCT account_id) AS accounts
    FROM $named_debits WHERE payee IS NOT NULL
    GROUP BY ALL
)
SELECT category_name,
       row_number() OVER (PARTITION BY category_name ORDER BY total_spent DESC, payee) AS place,
       payee, total_spent, debits, accounts,
       total_spent / nullif(sum(total_spent) OVER (PARTITION BY category_name), 0) AS share
FROM takings
QUALIFY place <= 10
