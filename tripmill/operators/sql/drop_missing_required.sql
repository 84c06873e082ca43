SELECT trip_seq, fare_amount, trip_distance, tpep_pickup_datetime
FROM trips
WHERE NOT isnan(fare_amount) AND NOT isnan(trip_distance) AND tpep_pickup_datetime IS NOT NULL
