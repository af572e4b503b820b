-- The least valid row of each transaction in the relation text_rows.
SELECT * FROM $lake_sales
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date_normalized, transaction_amount, exact_amount,
             customer_id, region_id, product_id, quantity, payment_method
) = 1
