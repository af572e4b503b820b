WITH feed_lines AS (FROM event_lines)
SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS event_count,
       min(arrival_seq) AS first_arrival_seq,
       field.key IN (
           'transaction_id', 'customer_id', 'region_id', 'quantity', 'amount', 'event_time'
       ) AS is_required
FROM $json_objects, json_each(event) AS field
GROUP BY ALL
