WITH boxed AS (SELECT * FROM gps_trips WHERE {{in_box:pickup}})
SELECT trip_seq, time_id + 1 AS time_id, 1::BIGINT AS payment_id, fare_amount, trip_distance,
    trip_duration_minutes, speed_mph, fare_per_mile, passenger_count,
    pickup_hour, pickup_day_of_week, is_weekend, 'unknown' AS payment_type
FROM {{keyed:boxed}}
