WITH kept AS {{valid:trips}}
SELECT pickup_day_of_week, pickup_hour, count(*) AS trip_count, quantile_cont(speed_mph, 0.1) AS p10_mph,
    quantile_cont(speed_mph, 0.5) AS p50_mph, quantile_cont(speed_mph, 0.9) AS p90_mph,
    p50_mph / (SELECT median(speed_mph) FROM kept) AS relative_speed
FROM kept
GROUP BY pickup_day_of_week, pickup_hour
