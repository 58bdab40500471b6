WITH months AS (
    SELECT ym, strftime(date_id, '%b %Y') AS label,
           sum(credited) AS Income, sum(debited) AS Expenses
    FROM $period_facts
    GROUP BY ALL
)
SELECT label, metric, amount
FROM months UNPIVOT INCLUDE NULLS (amount FOR metric IN (Income, Expenses))
ORDER BY metric DESC, ym
