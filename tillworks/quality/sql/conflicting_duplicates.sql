WITH texts AS (SELECT coalesce(COLUMNS(* EXCLUDE (ingestion_date)), '') FROM raw_transactions)
SELECT transaction_id,
       count(*) AS occurrence_count,
       count(DISTINCT texts) AS version_count,
       concat_ws(', ',
           if(count(DISTINCT customer_id) > 1, 'customer_id', NULL),
           if(count(DISTINCT transaction_date) > 1, 'transaction_date', NULL),
           if(count(DISTINCT transaction_amount) > 1, 'transaction_amount', NULL),
           if(count(DISTINCT region_id) > 1, 'region_id', NULL),
           if(count(DISTINCT product_id) > 1, 'product_id', NULL),
           if(count(DISTINCT quantity) > 1, 'quantity', NULL),
           if(count(DISTINCT payment_method) > 1, 'payment_method', NULL)
       ) AS differing_columns
FROM texts
WHERE transaction_id != ''
GROUP BY transaction_id
HAVING version_count > 1
