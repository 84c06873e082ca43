WITH fares AS (SELECT unnest([200, 500, 1000]) AS max_fare),
distances AS (SELECT *, unnest([50, 100, 200]) AS max_distance FROM fares),
speeds AS (SELECT *, unnest([60, 80, 100]) AS max_mph FROM distances),
limits AS (SELECT *, unnest([30, 60, 120]) AS min_seconds FROM speeds)
SELECT limits.*, count(trip_seq) AS trip_count, coalesce(sum(fare_amount), 0) AS fare_sum
FROM limits
LEFT JOIN {{with_features:trips}}
    ON fare_amount > 0 AND fare_amount <= max_fare AND trip_distance > 0 AND trip_distance <= max_distance
    AND tpep_dropoff_datetime >= tpep_pickup_datetime + to_seconds(min_seconds) AND speed_mph <= max_mph
GROUP BY ALL
