WITH totals AS (
    SELECT count(DISTINCT category_name) AS dim_category,
           count(DISTINCT date) AS dim_date,
           count(*) AS fact_transactions,
           coalesce(sum(magnitude) FILTER (type = 'credit'), 0) AS income,
           coalesce(sum(magnitude) FILTER (type = 'debit'), 0) AS expenses,
           income - expenses AS net
    FROM $good_lines
)
SELECT measure, figure AS before_load, figure AS after_load
FROM totals UNPIVOT (figure FOR measure IN (COLUMNS(*)))
