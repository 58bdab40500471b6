SELECT line_id,
       unnest(list_distinct([
           CASE WHEN type = 'debit' AND amount > 0 THEN 'positive_debit' END,
           CASE WHEN type = 'credit' AND amount < 0 THEN 'negative_credit' END,
           CASE WHEN type = 'debit' AND category_type = 'income' THEN 'debit_in_income' END,
           CASE WHEN type = 'credit' AND category_type = 'expense' THEN 'credit_in_expense' END
       ])) AS rule,
       account_id, category_name AS category, amount
FROM $typed_lines
