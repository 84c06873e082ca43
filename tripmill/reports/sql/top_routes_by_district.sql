WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trip_count, avg(fare_amount) AS mean_fare,
        avg(trip_duration_minutes) AS mean_minutes
    FROM {{valid:trips}}
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL)
SELECT p.district,
    row_number() OVER (PARTITION BY p.district ORDER BY trip_count DESC, pulocationid, dolocationid)::INTEGER AS place,
    pulocationid, dolocationid, p.zone_name AS pickup_zone, d.zone_name AS dropoff_zone,
    trip_count, mean_fare, mean_minutes
FROM routes
LEFT JOIN taxi_zones AS p ON p.location_id = pulocationid
LEFT JOIN taxi_zones AS d ON d.location_id = dolocationid
QUALIFY place <= 10
