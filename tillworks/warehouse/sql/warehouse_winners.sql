-- The row of each transaction that becomes its fact.
SELECT * FROM $warehouse_valid_rows
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date, transaction_amount,
             customer_id, region_id, product_id, quantity, payment_method
) = 1
