WITH pooled AS (
    SELECT transaction_key::VARCHAR AS transaction_key, transaction_id, true AS is_stored
    FROM wh_fact
    UNION ALL SELECT transaction_key::VARCHAR, transaction_id, false FROM wh_fact_pending
)
SELECT column_name, key_value,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS pending_rows
FROM pooled UNPIVOT (key_value FOR column_name IN (transaction_key, transaction_id))
GROUP BY column_name, key_value
HAVING count(*) > 1
