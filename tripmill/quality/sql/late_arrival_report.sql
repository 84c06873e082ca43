SELECT vendorid, store_and_fwd_flag, count(*) AS trip_count,
    count(*) FILTER (lag_minutes > 60) AS over_hour,
    count(*) FILTER (lag_minutes > 1440) AS over_day,
    count(*) FILTER (lag_minutes < 0) AS before_dropoff,
    quantile_cont(lag_minutes, 0.5) AS p50_minutes,
    quantile_cont(lag_minutes, 0.99) AS p99_minutes,
    max(lag_minutes) AS max_minutes
FROM {{valid_with_lag}}
GROUP BY ALL
