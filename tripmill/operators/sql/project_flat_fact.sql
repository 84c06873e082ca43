SELECT fare_amount, trip_distance, trip_duration_minutes, speed_mph, fare_per_mile, passenger_count,
    pickup_hour, payment_type
FROM {{valid:trips}}
