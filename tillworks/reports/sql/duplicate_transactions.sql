SELECT DISTINCT transaction_id, count(*) OVER (PARTITION BY transaction_id) AS occurrence_count
FROM raw_transactions
WHERE transaction_id != ''
QUALIFY occurrence_count > 1
ORDER BY occurrence_count DESC, transaction_id
