SELECT transaction_id,
       nullif(customer_id, '') AS customer_id,
       nullif(transaction_date, '') AS transaction_date,
       nullif(transaction_amount, '') AS transaction_amount,
       nullif(region_id, '') AS region_id,
       nullif(product_id, '') AS product_id,
       nullif(quantity, '') AS quantity,
       nullif(payment_method, '') AS payment_method,
       count(*) AS staged_rows,
       min(ingestion_date) AS first_ingestion_date,
       max(ingestion_date) AS last_ingestion_date,
       CASE WHEN NOT in_warehouse THEN 'invalid' WHEN place = 1 THEN 'loaded' ELSE 'duplicate' END
           AS outcome
FROM (
    SELECT *, rank() OVER (
        PARTITION BY in_warehouse
        ORDER BY full_date, money, customer_id, region_id, product_id, pieces, payment_method
    ) AS place
    FROM $warehouse_verdicts WHERE transaction_id = 'S000000000000'
)
GROUP BY ALL
