WITH files AS (
    SELECT source_file,
           coalesce(any_value(fields) FILTER (line_no = 1 AND content != ''), []) AS header,
           ['transaction_id', 'customer_id', 'transaction_date', 'transaction_amount',
            'region_id', 'product_id', 'quantity', 'payment_method'] AS required
    FROM $csv_line_fields
    GROUP BY source_file
)
SELECT source_file,
       array_to_string(list_filter(required, lambda name: name NOT IN header), ', ')
           AS missing_columns,
       len(list_filter(header, lambda name: name NOT IN required))::INTEGER AS extra_columns,
       header = required AS header_ok
FROM files
