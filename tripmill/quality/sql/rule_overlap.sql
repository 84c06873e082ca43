SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY vendorid) AS vendor_share
FROM (
    SELECT vendorid,
        coalesce(isnan(fare_amount) OR fare_amount <= 0 OR fare_amount > 500, true) AS bad_fare,
        coalesce(isnan(trip_distance) OR trip_distance <= 0 OR trip_distance > 100, true) AS bad_distance,
        trip_duration_minutes IS NULL AS bad_times,
        coalesce(trip_duration_minutes < 1, false) AS too_short,
        coalesce(trip_duration_minutes > 0 AND NOT isnan(trip_distance) AND speed_mph > 80, false) AS too_fast,
        count(*) AS trip_count
    FROM {{with_features:trips}}
    GROUP BY ALL)
