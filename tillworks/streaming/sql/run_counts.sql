SELECT count(*) AS input_events,
       count(*) FILTER (arrival_seq = first_arrival_seq) AS processed_events,
       input_events - processed_events AS dlq_events,
       count(*) FILTER (arrival_seq > first_arrival_seq) AS duplicate_events
FROM $judged_events
