SELECT arrival_seq, rejection_reason FROM $judged_events
