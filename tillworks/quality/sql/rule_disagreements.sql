WITH text_rows AS $warehouse_verdicts
SELECT transaction_id, customer_id, transaction_date, transaction_amount,
       region_id, product_id, quantity, payment_method, ingestion_date,
       if(in_warehouse, 'warehouse', 'lake') AS accepted_by
FROM $lake_verdicts
WHERE in_warehouse != (failed_columns = '')
