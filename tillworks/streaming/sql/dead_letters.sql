SELECT arrival_seq, payload,
       coalesce(rejection_reason, 'Duplicate transaction_id') AS rejection_reason
FROM $judged_events
WHERE arrival_seq IS DISTINCT FROM first_arrival_seq
