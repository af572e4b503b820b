WITH text_rows AS (FROM raw_transactions)
SELECT ingestion_date, column_name,
       count(*) AS total_rows,
       count(*) FILTER (coalesce(text, '') = '') AS missing_rows,
       count(*) FILTER (text != '' AND column_name IN split(failed_columns, ', ')) AS bad_rows
FROM $lake_verdicts UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    transaction_id, customer_id, transaction_date, transaction_amount,
    region_id, product_id, quantity, payment_method
))
GROUP BY ALL
