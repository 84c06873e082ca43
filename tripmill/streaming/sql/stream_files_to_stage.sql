WITH typed AS {{delivered_trips}}
SELECT file_id, record_no, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    payment_type, fare_amount, trip_duration_minutes, speed_mph, fare_per_mile,
    pickup_hour, pickup_day_of_week, is_weekend
FROM {{valid:typed}}
WHERE NOT has_coordinates OR ({{in_box:pickup}} AND {{in_box:dropoff}})
