SELECT sum(credited) AS income, sum(debited) AS expenses, income - expenses AS savings,
       count(*) AS txns, txns = 0 AS is_empty, coalesce(income = 0, false) AS no_income,
       coalesce(savings < 0, false) AS is_deficit
FROM $period_facts
