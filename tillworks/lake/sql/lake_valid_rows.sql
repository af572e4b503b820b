WITH text_rows AS (FROM raw_transactions)
SELECT transaction_id, customer_id, transaction_date_normalized, transaction_amount,
       region_id, product_id, quantity, payment_method
FROM $lake_sales
