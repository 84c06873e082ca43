SELECT tpep_pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (received_at < '2019-03-01') AS trips_before,
    count(*) AS trip_count,
    sum(fare_amount) AS fare_sum,
    CASE WHEN trips_before = 0 THEN 'new' WHEN trips_before = trip_count THEN 'untouched' ELSE 'updated' END
        AS day_state
FROM {{valid:trips}}
GROUP BY pickup_date
