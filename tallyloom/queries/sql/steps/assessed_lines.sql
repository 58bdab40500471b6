-- Every line with its parsed values and its faults.
WITH parsed AS (
    SELECT line_id, upload_id, account_id, received_at, date_text, amount_text,
           date AS raw_date, amount AS raw_amount, type AS raw_type,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') AND date_text >= '0001'
                THEN try_cast(date_text AS DATE) END AS date,
           description_text AS description,
           category_text AS category,
           CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(amount_text AS DECIMAL(12, 2)) END AS amount,
           lower(type_text) AS type
    FROM $stripped_lines
)
SELECT *,
       date_text IS NULL AS null_date,
       date_text IS NOT NULL AND date IS NULL AS bad_date,
       amount_text IS NOT NULL AND amount IS NULL AS bad_amount,
       type IS NULL OR type NOT IN ('credit', 'debit') AS bad_type,
       NOT (null_date OR bad_date OR bad_amount OR bad_type) AS is_good
FROM parsed
