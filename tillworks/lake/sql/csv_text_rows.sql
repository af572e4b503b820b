-- The delivered data lines, bound to the eight columns by position.
SELECT source_file, line_no,
       nullif(fields[1], '') AS transaction_id,
       nullif(fields[2], '') AS customer_id,
       nullif(fields[3], '') AS transaction_date,
       nullif(fields[4], '') AS transaction_amount,
       nullif(fields[5], '') AS region_id,
       nullif(fields[6], '') AS product_id,
       nullif(fields[7], '') AS quantity,
       nullif(fields[8], '') AS payment_method,
       len(fields) AS field_count
FROM $csv_line_fields
WHERE is_data
