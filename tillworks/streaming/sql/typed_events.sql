WITH feed_lines AS (FROM event_lines),
texts AS (
    SELECT *, event ->> 'quantity' AS units, event ->> 'amount' AS money,
           -- DuckDB would respell an id that is a number with a fraction or an exponent.
           [if(json_type(event, name) = 'DOUBLE',
               regexp_extract(payload, '"' || name || '"\s*:\s*([-+.\deE]+)', 1),
               event ->> name)
            FOR name IN ['transaction_id', 'customer_id', 'region_id']] AS ids
    FROM $json_objects
)
SELECT arrival_seq,
       event IS NULL AS malformed,
       ids[1] AS transaction_id,
       ids[2] AS customer_id,
       ids[3] AS region_id,
       CASE WHEN units SIMILAR TO ' *[+-]?\d+ *' THEN try_cast(units AS BIGINT)
            WHEN json_type(event, 'quantity') = 'BOOLEAN' THEN (units = 'true')::BIGINT
            WHEN json_type(event, 'quantity') = 'DOUBLE'
                THEN try_cast(trunc(try_cast(units AS DOUBLE)) AS BIGINT)
       END AS quantity,
       CASE WHEN json_type(event, 'amount') = 'BOOLEAN' THEN (money = 'true')::DOUBLE
            WHEN money SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
                AND isfinite(try_cast(money AS DOUBLE)) THEN try_cast(money AS DOUBLE)
       END AS amount,
       if(json_type(event, 'event_time') = 'VARCHAR', event ->> 'event_time', NULL) AS event_time
FROM texts
