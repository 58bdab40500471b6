SELECT account_id, min(date_id) AS first_day, max(date_id) AS last_day,
       count(DISTINCT ym) AS active_months, count(*) AS transactions,
       coalesce(sum(credited), 0) AS total_income, coalesce(sum(debited), 0) AS total_expenses,
       total_income - total_expenses AS net_savings,
       net_savings / nullif(total_income, 0) AS savings_rate
FROM $facts
GROUP BY account_id
