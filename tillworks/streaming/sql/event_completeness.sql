SELECT count(*) AS total_events,
       count(*) FILTER (missing = '') AS complete_events,
       total_events - complete_events AS incomplete_events
FROM $judged_events
