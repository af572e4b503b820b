SELECT transaction_id, customer_id, full_date AS transaction_date, money AS transaction_amount,
       region_id, product_id, pieces AS quantity, payment_method
FROM $warehouse_verdicts
WHERE in_warehouse
