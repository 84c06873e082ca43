WITH latest AS (
    SELECT * FROM trip_corrections
    QUALIFY row_number() OVER (PARTITION BY trip_seq ORDER BY issued_at DESC, correction_id DESC) = 1),
loaded AS {{valid:trips}}
SELECT trip_seq, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    payment_type, fare_amount, trip_duration_minutes, speed_mph, fare_per_mile, origin
FROM (
    SELECT *, 'kept' AS origin FROM loaded ANTI JOIN latest USING (trip_seq)
    UNION ALL BY NAME
    SELECT *, if(trip_seq IN (SELECT trip_seq FROM loaded), 'updated', 'inserted') AS origin
    FROM {{valid:latest}}
    WHERE NOT is_void)
