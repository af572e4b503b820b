WITH parts AS (
    SELECT arrival_seq, unnest(regexp_extract(
        event_time,
        '^(\d{4}-\d\d-\d\d)(?:T([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
            || '(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z',
        ['ymd', 'hh', 'mm', 'ss', 'fraction', 'zone']
    ))
    FROM $typed_events
    WHERE NOT malformed
),
times AS (
    SELECT arrival_seq, zone,
           if(ymd >= '0001', try_cast(ymd AS DATE), NULL)
               + to_hours(('0' || hh)::INTEGER) + to_minutes(('0' || mm)::INTEGER)
               + to_microseconds((ss || rpad(fraction, 6, '0'))::BIGINT) AS local_time,
           if(zone[1] = '-', -1, 1)
               * (('0' || zone[2:3])::INTEGER * 60 + ('0' || zone[5:6])::INTEGER) AS minutes_east
    FROM parts
)
SELECT arrival_seq,
       local_time - to_minutes(minutes_east) AS event_instant,
       replace(strftime(local_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           || if(zone != '' AND minutes_east = 0, '+00:00', zone) AS event_time_text
FROM times
