WITH usual AS {{with_usual_times_only:raw_trips}},
typed AS {{typed_fields:usual}}
SELECT trip_seq, time_id + 1 AS time_id, payment_position + 1 AS payment_id, fare_amount,
    trip_distance, trip_duration_minutes, speed_mph, fare_per_mile, passenger_count,
    pickup_hour, pickup_day_of_week, is_weekend, payment_type
FROM {{keyed:typed}}
