WITH flagged AS (
    SELECT batch_id,
           transaction_id IS NULL
           OR count(*) OVER (PARTITION BY transaction_id) > 1
           OR transaction_id IN (SELECT transaction_id FROM fact_transactions) AS clashes
    FROM staged_facts
), batches AS (
    SELECT batch_id, count(*) AS batch_rows, count(*) FILTER (clashes) AS clashing_rows,
           clashing_rows = 0 AS appended
    FROM flagged
    GROUP BY batch_id
)
SELECT *, (SELECT count(*) FROM fact_transactions)
          + (sum(if(appended, batch_rows, 0)) OVER (ORDER BY batch_id))::BIGINT AS table_rows
FROM batches
