SELECT trip_seq, time_id, payment_id, fare_amount, trip_distance, trip_duration_minutes, speed_mph,
    fare_per_mile, passenger_count, pickup_hour, pickup_day_of_week, is_weekend, payment_type
FROM {{keyed:trips}}
