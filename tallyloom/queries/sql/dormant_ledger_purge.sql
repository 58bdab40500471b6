WITH dormant AS (
    SELECT account_id FROM fact_transactions
    GROUP BY account_id HAVING max(date_id) < DATE '2024-01-01'
    EXCEPT SELECT account_id FROM staged_facts
    EXCEPT SELECT account_id FROM ledger_lines
    EXCEPT SELECT account_id FROM ledger_files
    EXCEPT SELECT account_id FROM foreign_files
), held AS (
    SELECT 'fact' AS kind, account_id, transaction_id FROM fact_transactions
    UNION ALL SELECT 'edit', account_id, transaction_id FROM fact_edits
    UNION ALL SELECT 'request', account_id, NULL FROM report_requests WHERE account_id IS NOT NULL
), judged AS (
    SELECT *, account_id IN (FROM dormant) AS is_dormant,
           (account_id IN (FROM dormant) OR transaction_id IN (
               SELECT transaction_id FROM fact_transactions SEMI JOIN dormant USING (account_id)
           )) IS TRUE AS erased
    FROM held
)
SELECT account_id, is_dormant AS dormant,
       count(*) FILTER (kind = 'fact' AND NOT erased) AS facts_kept,
       count(*) FILTER (kind = 'fact' AND erased) AS facts_erased,
       count(*) FILTER (kind = 'edit' AND NOT erased) AS edits_kept,
       count(*) FILTER (kind = 'edit' AND erased) AS edits_erased,
       count(*) FILTER (kind = 'request' AND NOT erased) AS requests_kept,
       count(*) FILTER (kind = 'request' AND erased) AS requests_erased
FROM judged
GROUP BY account_id, is_dormant
