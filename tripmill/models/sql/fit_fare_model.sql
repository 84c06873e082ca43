-- Each slope is that of the fare on the part of its variable which the other variable does not explain.
WITH usable AS (
    SELECT is_weekend, fare_amount AS fare, trip_distance AS miles, trip_duration_minutes AS minutes
    FROM {{valid:trips}}
    WHERE trip_duration_minutes <= 180),
unexplained AS (
    SELECT *, miles - minutes * regr_slope(miles, minutes) OVER days AS own_miles,
        minutes - miles * regr_slope(minutes, miles) OVER days AS own_minutes,
        abs(corr(miles, minutes) OVER days) < 1 - 1e-12 AS is_unique
    FROM usable
    WINDOW days AS (PARTITION BY is_weekend)),
slopes AS (
    SELECT is_weekend, regr_slope(fare, own_miles) AS per_mile, regr_slope(fare, own_minutes) AS per_minute
    FROM unexplained
    WHERE is_unique
    GROUP BY is_weekend)
SELECT is_weekend, count(*) AS trip_count, avg(fare - per_mile * miles - per_minute * minutes) AS base_fare,
    per_mile, per_minute, stddev_pop(fare - per_mile * miles - per_minute * minutes) AS rmse
FROM usable LEFT JOIN slopes USING (is_weekend)
GROUP BY is_weekend, per_mile, per_minute
