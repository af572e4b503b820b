WITH text_rows AS (FROM raw_transactions)
SELECT * EXCLUDE (sale_day, amount, units, failed_columns), concat_ws(', ',
    if(transaction_id != '', NULL, 'transaction_id'),
    if(customer_id != '', NULL, 'customer_id'),
    if(transaction_date != '', NULL, 'transaction_date'),
    if(amount IS NOT NULL OR transaction_amount SIMILAR TO '[+-]?(NaN|Inf|Infinity)',
       NULL, 'transaction_amount'),
    if(region_id != '', NULL, 'region_id'),
    if(product_id != '', NULL, 'product_id'),
    if(units IS NOT NULL, NULL, 'quantity'),
    if(payment_method != '', NULL, 'payment_method')
) AS null_columns
FROM $lake_verdicts
WHERE null_columns != ''
