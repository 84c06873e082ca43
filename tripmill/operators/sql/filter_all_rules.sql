SELECT trip_seq, fare_amount, trip_distance, tpep_pickup_datetime, pickup_latitude, pickup_longitude
FROM gps_trips
WHERE {{amounts_in_range}} AND {{in_box:pickup}} AND tpep_pickup_datetime IS NOT NULL
