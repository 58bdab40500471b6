WITH months AS (
    SELECT ym AS month,
           coalesce(sum(amount), 0) AS spent,
           coalesce(sum(amount) FILTER (weekday IN ('Saturday', 'Sunday')), 0) AS weekend_spent
    FROM $named_debits
    LEFT JOIN dim_date USING (date_id)
    WHERE category_name = 'Kid''s Things'
    GROUP BY ym
)
SELECT *,
       (SELECT coalesce(sum(debited), 0) FROM $facts WHERE ym = month) AS month_expenses,
       sum(spent) OVER () AS category_total,
       (SELECT coalesce(sum(debited), 0) FROM $facts) AS ledger_expenses
FROM months
