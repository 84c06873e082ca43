WITH entries AS (
    SELECT *, abs(fare_amount) AS amount,
        row_number() OVER (
            PARTITION BY fare_amount, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
            ORDER BY trip_seq) AS turn
    FROM {{trips_without_nan}})
SELECT r.trip_seq AS reversal_trip_seq, r.amount, c.trip_seq AS charge_trip_seq,
    date_diff('microsecond', c.received_at, r.received_at) / 6e7 AS delay_minutes
FROM entries AS r
LEFT JOIN entries AS c
    ON c.fare_amount = r.amount AND c.turn = r.turn AND c.tpep_pickup_datetime = r.tpep_pickup_datetime
    AND c.tpep_dropoff_datetime IS NOT DISTINCT FROM r.tpep_dropoff_datetime
    AND c.vendorid IS NOT DISTINCT FROM r.vendorid
    AND c.pulocationid IS NOT DISTINCT FROM r.pulocationid
    AND c.dolocationid IS NOT DISTINCT FROM r.dolocationid
WHERE r.fare_amount < 0
