SELECT transaction_id, edit_id,
       if(transaction_id IN (SELECT transaction_id FROM fact_transactions),
          if(is_delete, 'deleted', 'updated'), if(is_delete, 'absent', 'inserted')) AS outcome,
       f.* EXCLUDE (transaction_id)
FROM $winning_edits
LEFT JOIN $edited_facts AS f USING (transaction_id)
