WITH text_rows AS (
    SELECT * EXCLUDE (failed_columns) REPLACE (
        trim(transaction_date, ' ') AS transaction_date,
        trim(quantity, ' ') AS quantity,
        list_filter(
            ['Credit Card', 'Debit Card', 'UPI', 'Cash'],
            lambda known: lower(known) = lower(trim(payment_method, ' '))
                AND strlen(payment_method) = length(payment_method)
        )[1] AS payment_method
    )
    FROM $quarantined_rows
)
SELECT transaction_id, customer_id, transaction_date_normalized, transaction_amount,
       region_id, product_id, quantity, payment_method
FROM $lake_winners
WHERE transaction_id NOT IN (SELECT transaction_id FROM $lake_valid_rows)
