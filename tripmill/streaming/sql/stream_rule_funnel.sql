SELECT received_at::DATE AS received_date, vendorid,
    CASE
        WHEN NOT coalesce(fare_amount > 0 AND fare_amount <= 500, false) THEN 'fare'
        WHEN NOT coalesce(trip_distance > 0 AND trip_distance <= 100, false) THEN 'distance'
        WHEN tpep_pickup_datetime IS NULL THEN 'required'
        WHEN tpep_dropoff_datetime IS NULL THEN 'times'
        WHEN {{is_plausible}} THEN 'kept'
        ELSE 'plausible'
    END AS outcome,
    count(*) AS trip_count
FROM {{with_features:trips}}
GROUP BY ALL
