-- Every row of the relation text_rows with its typed values and the columns that fail the rules.
SELECT *, concat_ws(', ',
    if(transaction_id != '', NULL, 'transaction_id'),
    if(customer_id != '', NULL, 'customer_id'),
    if(sale_day >= DATE '0001-01-01', NULL, 'transaction_date'),
    CASE WHEN amount > 0 AND amount < 1e22 THEN NULL
         WHEN amount = 1e22 AND try_cast(transaction_amount AS DECIMAL(28, 6)) > 0 THEN NULL
         ELSE 'transaction_amount' END,
    if(region_id != '', NULL, 'region_id'),
    if(product_id != '', NULL, 'product_id'),
    if(units > 0, NULL, 'quantity'),
    if(payment_method IN ('Credit Card', 'Debit Card', 'UPI', 'Cash'), NULL, 'payment_method')
) AS failed_columns
FROM (
    SELECT *,
        CASE WHEN transaction_date SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?'
            THEN try_cast(left(transaction_date, 10) AS DATE) END AS sale_day,
        CASE WHEN trim(transaction_amount, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            THEN try_cast(transaction_amount AS DOUBLE) END AS amount,
        CASE WHEN quantity SIMILAR TO '[+-]?\d+' THEN try_cast(quantity AS INTEGER) END AS units
    FROM text_rows
)
