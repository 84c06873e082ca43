SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trip_count,
    sum(fare_amount) AS fare_sum, count(*) FILTER (lag_minutes > 1440) AS late_trips
FROM {{valid_with_lag}}
GROUP BY ALL
