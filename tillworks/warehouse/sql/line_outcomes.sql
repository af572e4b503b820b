-- The lines with eight fields stand in for the deliveries, so that the same rules judge them.
WITH lines AS $csv_text_rows,
raw_transactions AS (FROM lines WHERE field_count = 8),
valid AS (
    SELECT source_file, line_no,
           dense_rank() OVER (ORDER BY transaction_id) AS transaction_key,
           row_number() OVER (
               PARTITION BY transaction_id
               ORDER BY full_date, money, customer_id, region_id, product_id, pieces,
                        payment_method, source_file, line_no
           ) AS place
    FROM $warehouse_verdicts WHERE in_warehouse
)
SELECT source_file, line_no, field_count::INTEGER AS field_count,
       CASE WHEN field_count < 8 THEN 'too_few_fields'
            WHEN field_count > 8 THEN 'too_many_fields'
            WHEN place IS NULL THEN 'invalid'
            WHEN place = 1 THEN 'loaded'
            ELSE 'duplicate' END AS outcome,
       transaction_key
FROM lines LEFT JOIN valid USING (source_file, line_no)
