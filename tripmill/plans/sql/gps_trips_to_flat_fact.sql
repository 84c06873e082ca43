WITH boxed AS (SELECT * FROM gps_trips WHERE {{in_box:pickup}})
SELECT trip_seq, fare_amount, trip_distance, trip_duration_minutes, speed_mph, fare_per_mile,
    passenger_count, pickup_hour, payment_type, time_position AS time_id, payment_id
FROM {{keyed:boxed}}
