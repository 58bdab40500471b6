-- The edit that decides each fact.
SELECT * FROM fact_edits
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY edited_at DESC, edit_id DESC) = 1
