-- Every delivered row with its typed values, and whether the warehouse takes it.
SELECT *,
    CASE WHEN transaction_date SIMILAR TO '\d{4}-\d\d-\d\d' AND transaction_date >= '0001'
        THEN try_cast(transaction_date AS DATE) END AS full_date,
    CASE WHEN transaction_amount SIMILAR TO '-?\d+(\.\d+)?'
            AND transaction_amount NOT SIMILAR TO '-.*[1-9].*'
        THEN try_cast(transaction_amount AS DECIMAL(18, 2)) END AS money,
    CASE WHEN quantity SIMILAR TO '\d+' THEN try_cast(quantity AS INTEGER) END AS pieces,
    coalesce(
        list_bool_and(list_transform(
            [transaction_id, customer_id, region_id, product_id],
            lambda id: coalesce(trim(id, ' ') != '' AND length(id) <= 50, false)
        ))
        AND full_date IS NOT NULL AND money IS NOT NULL AND pieces > 0
        AND payment_method IN ('Credit Card', 'Debit Card', 'UPI', 'Cash'),
        false
    ) AS in_warehouse
FROM raw_transactions
