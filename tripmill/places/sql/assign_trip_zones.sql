WITH edges AS (
    SELECT location_id, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
    FROM taxi_zones
    WHERE len(outline) >= 3
        AND len(list_filter(outline, lambda c: isfinite(c.latitude) AND isfinite(c.longitude))) = len(outline)),
points AS (
    SELECT trip_seq, unnest([true, false]) AS is_pickup,
        unnest([pickup_latitude, dropoff_latitude]) AS y, unnest([pickup_longitude, dropoff_longitude]) AS x
    FROM gps_trips),
holding AS (
    SELECT trip_seq, is_pickup, location_id
    FROM points
    JOIN edges ON y >= least(a.latitude, b.latitude) AND y < greatest(a.latitude, b.latitude)
    WHERE x < a.longitude + (y - a.latitude) / (b.latitude - a.latitude) * (b.longitude - a.longitude)
    GROUP BY ALL
    HAVING count(*) % 2 = 1)
SELECT trip_seq, min(location_id) FILTER (is_pickup) AS pulocationid,
    min(location_id) FILTER (NOT is_pickup) AS dolocationid
FROM gps_trips LEFT JOIN holding USING (trip_seq)
GROUP BY trip_seq
