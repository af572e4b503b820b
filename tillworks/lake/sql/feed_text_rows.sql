-- The objects on the transaction feed as text rows: strings and numbers as text, all else null.
WITH feed_lines AS (FROM wide_event_lines),
objects AS (
    -- DuckDB would respell an id that is a number with a fraction or an exponent.
    SELECT *, [if(json_type(event, name) = 'DOUBLE',
                  to_json(regexp_extract(payload, '"' || name || '"\s*:\s*([-+.\deE]+)', 1)),
                  json_extract(event, name))
               FOR name IN ['transaction_id', 'customer_id', 'region_id', 'product_id']] AS ids
    FROM $json_objects
),
fields AS (
    SELECT ids[1] AS transaction_id,
           ids[2] AS customer_id,
           event -> 'transaction_date' AS transaction_date,
           event -> 'transaction_amount' AS transaction_amount,
           ids[3] AS region_id,
           ids[4] AS product_id,
           event -> 'quantity' AS quantity,
           event -> 'payment_method' AS payment_method,
           arrival_seq
    FROM objects
)
SELECT if(json_type(COLUMNS(* EXCLUDE (arrival_seq))) IN ('BOOLEAN', 'ARRAY', 'OBJECT'),
          NULL, json_extract_string(COLUMNS(* EXCLUDE (arrival_seq)), '$')),
       arrival_seq
FROM fields
