WITH text_rows AS (FROM $csv_text_rows JOIN $csv_headers USING (source_file)),
sales AS (
    SELECT source_file, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY transaction_date_normalized, transaction_amount, exact_amount,
                 customer_id, region_id, product_id, quantity, payment_method, source_file
    ) AS place
    FROM $lake_sales
    WHERE header_ok
),
counted AS (
    SELECT source_file, header_ok,
        (SELECT count(*) FROM text_rows WHERE source_file = files.source_file) AS data_rows,
        (SELECT count(*) FROM sales WHERE source_file = files.source_file AND place > 1) AS losers,
        (SELECT count(*) FROM sales WHERE source_file = files.source_file AND place = 1) AS winners
    FROM $csv_headers AS files
)
SELECT source_file, header_ok, data_rows, data_rows - losers - winners AS quarantined_rows,
       losers AS duplicate_rows, winners AS processed_rows
FROM counted
