-- The events that are accepted, with all that is known of them.
SELECT * FROM $judged_events WHERE arrival_seq = first_arrival_seq
