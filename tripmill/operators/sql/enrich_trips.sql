WITH typed AS {{typed_with_coordinates:raw_trips}}
SELECT trip_seq, tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration_minutes, speed_mph,
    fare_per_mile, pickup_hour, pickup_day_of_week, is_weekend
FROM {{valid:typed}}
WHERE {{in_box:pickup}} AND {{in_box:dropoff}}
