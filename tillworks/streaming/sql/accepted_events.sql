SELECT transaction_id, customer_id, region_id, quantity, amount, event_instant AS event_time
FROM $first_valid_events
