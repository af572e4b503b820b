SELECT later.arrival_seq, transaction_id, first_arrival_seq,
       later.payload = earlier.payload AS same_payload
FROM $judged_events AS later
JOIN event_lines AS earlier ON earlier.arrival_seq = first_arrival_seq
WHERE later.arrival_seq > first_arrival_seq
