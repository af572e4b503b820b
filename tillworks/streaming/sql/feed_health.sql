SELECT date_trunc('hour', arrived_at) AS hour_start,
       count(*) FILTER (arrival_seq = first_arrival_seq) AS accepted_events,
       count(*) FILTER (arrival_seq > first_arrival_seq) AS duplicate_events,
       count(rejection_reason) AS invalid_events,
       count(*) FILTER (
           arrival_seq = first_arrival_seq AND arrived_at > event_instant + INTERVAL 1 HOUR
       ) AS late_events
FROM $judged_events
GROUP BY ALL
