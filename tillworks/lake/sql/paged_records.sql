WITH records AS (
    SELECT unnest(json_extract(body, '$.records[*]')) AS record, changed_at
    FROM (FROM source_api_pages WHERE json_valid(body))
)
SELECT nullif(record ->> 'transaction_id', '') AS transaction_id,
       nullif(record ->> 'customer_id', '') AS customer_id,
       nullif(record ->> 'transaction_date', '') AS transaction_date,
       nullif(record ->> 'transaction_amount', '') AS transaction_amount,
       nullif(record ->> 'region_id', '') AS region_id,
       nullif(record ->> 'product_id', '') AS product_id,
       nullif(record ->> 'quantity', '') AS quantity,
       nullif(record ->> 'payment_method', '') AS payment_method,
       changed_at::DATE AS ingestion_date
FROM records
