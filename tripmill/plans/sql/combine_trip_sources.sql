WITH together AS (
    SELECT *, 'gps_trips' AS source, [1, trip_seq] AS place
    FROM gps_trips
    WHERE {{in_box:pickup}} AND {{in_box:dropoff}}
    UNION ALL BY NAME
    SELECT *, 'raw_trips' AS source, [2, trip_seq] AS place
    FROM {{typed_with_coordinates:raw_trips}}
    WHERE {{in_box:pickup}} AND {{in_box:dropoff}}
    UNION ALL BY NAME
    SELECT *, 'trips' AS source, [3, trip_seq] AS place FROM trips),
kept AS {{valid:together}}
SELECT source, time_id, payment_id, pickup_hour, pickup_day_of_week, is_weekend, payment_type,
    count(*) AS trip_count, sum(fare_amount) AS fare_sum, sum(trip_distance) AS distance_sum
FROM {{with_ids:kept}}
GROUP BY ALL
