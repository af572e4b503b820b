-- Every non-blank line of the event feed with its values, its reason, and its id's first arrival.
WITH feed_lines AS (FROM event_lines),
events AS (
    SELECT *, array_to_string(list_filter(
        ['amount', 'customer_id', 'event_time', 'quantity', 'region_id', 'transaction_id'],
        lambda name: coalesce(event ->> name, '') = ''
    ), ', ') AS missing
    FROM $json_objects
    JOIN $typed_events USING (arrival_seq)
    LEFT JOIN $event_times USING (arrival_seq)
),
judged AS (
    SELECT *, CASE
        WHEN malformed THEN 'Malformed JSON'
        WHEN missing != '' THEN 'Missing required fields: ' || missing
        WHEN quantity <= 0 THEN 'Quantity must be greater than zero'
        WHEN quantity > 0 AND amount < 0 AND amount > -1e22 THEN 'Amount cannot be negative'
        WHEN quantity > 0 AND abs(amount) < 1e22 AND event_instant IS NOT NULL THEN NULL
        ELSE 'Invalid quantity, amount or event_time'
    END AS rejection_reason
    FROM events
)
SELECT *,
       try_cast(amount::VARCHAR AS DECIMAL(28, 6)) AS exact_amount,
       CASE WHEN rejection_reason IS NULL
           THEN min(arrival_seq) OVER (PARTITION BY transaction_id, rejection_reason)
       END AS first_arrival_seq
FROM judged
