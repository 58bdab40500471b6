WITH f AS $facts, figures (panel, item, value) AS (
    SELECT 'kpi', unnest(['TOTAL INCOME', 'TOTAL EXPENSES', 'NET SAVINGS', 'TRANSACTIONS']),
           unnest([sum(credited), sum(debited), sum(credited) - sum(debited), count(*)])
    FROM f HAVING count(*) > 0
    UNION ALL
    SELECT 'income', strftime(date_id, '%b %Y'), sum(credited) FROM f GROUP BY ALL
    UNION ALL
    SELECT 'expenses', strftime(date_id, '%b %Y'), sum(debited) FROM f GROUP BY ALL
    UNION ALL
    SELECT 'spending', category_name, sum(amount) FROM $named_debits
    WHERE category_name IN (SELECT category_name FROM dim_category WHERE category_type = 'expense')
    GROUP BY ALL
)
SELECT *, if(panel = 'kpi' AND item = 'TRANSACTIONS',
             value::BIGINT::VARCHAR, format('₹{:,.0f}', value::DOUBLE)) AS display
FROM figures
