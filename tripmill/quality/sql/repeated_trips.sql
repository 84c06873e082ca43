SELECT first_trip_seq, last_trip_seq, copies, first_received_at, last_received_at
FROM (
    SELECT * EXCLUDE (trip_seq, received_at), min(trip_seq) AS first_trip_seq, max(trip_seq) AS last_trip_seq,
        count(*) AS copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM {{trips_without_nan}}
    GROUP BY ALL)
WHERE copies > 1
