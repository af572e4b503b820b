SELECT transaction_id,
       count(*) AS attempts,
       max(arrival_seq) AS last_arrival_seq,
       last(rejection_reason ORDER BY arrival_seq) AS last_reason
FROM $judged_events
WHERE transaction_id != ''
GROUP BY transaction_id
HAVING count(first_arrival_seq) = 0
