WITH placed AS (
    SELECT *, CASE WHEN received_at < '2019-02-01' THEN 1 WHEN received_at < '2019-03-01' THEN 2 ELSE 3 END AS delivery,
        [delivery, trip_seq] AS place
    FROM {{valid:trips}})
SELECT trip_seq, delivery, time_id, payment_id, fare_amount, trip_distance, trip_duration_minutes,
    speed_mph, fare_per_mile, passenger_count
FROM {{with_ids:placed}}
