WITH accepted AS {{accepted_trips}},
placed AS (SELECT *, [file_id, record_no] AS place FROM {{valid:accepted}})
SELECT file_id, record_no, time_id + 1 AS time_id, payment_id + 1 AS payment_id, fare_amount,
    trip_distance, trip_duration_minutes, speed_mph, fare_per_mile, passenger_count,
    pickup_hour, pickup_day_of_week, is_weekend, payment_type
FROM {{with_ids:placed}}
