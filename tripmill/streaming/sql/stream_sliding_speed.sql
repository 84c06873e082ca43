SELECT district, time_bucket(INTERVAL 15 MINUTE, tpep_dropoff_datetime) - to_minutes(back) AS window_start,
    count(*) AS trip_count, sum(trip_distance) / sum(trip_duration_minutes / 60) AS speed_mph
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {{valid_with_lag}} WHERE lag_minutes BETWEEN 0 AND 60)
LEFT JOIN taxi_zones ON location_id = pulocationid
GROUP BY district, window_start
