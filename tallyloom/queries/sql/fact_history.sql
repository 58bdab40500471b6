WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY edited_at, edit_id) AS version
    FROM (SELECT DISTINCT * FROM fact_edits)
    UNION ALL BY NAME
    SELECT *, 0 AS version, false AS is_delete
    FROM fact_transactions SEMI JOIN fact_edits USING (transaction_id)
)
SELECT transaction_id, version, edit_id, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY transaction_id ORDER BY version) AS valid_to,
       is_delete,
       if(is_delete, NULL, date_id) AS date_id,
       if(is_delete, NULL, category_id) AS category_id,
       if(is_delete, NULL, description) AS description,
       if(is_delete, NULL, amount) AS amount,
       if(is_delete, NULL, transaction_type) AS transaction_type,
       if(is_delete, NULL, account_id) AS account_id
FROM versions
