-- The facts once the edits are applied.
SELECT * FROM fact_transactions ANTI JOIN fact_edits USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (edit_id, edited_at, is_delete) FROM $winning_edits WHERE NOT is_delete
