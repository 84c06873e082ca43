WITH RECURSIVE passes AS (
    SELECT is_weekend, pickup_hour, speed_mph, 0 AS trims FROM {{valid:trips}}
    UNION ALL
    SELECT is_weekend, pickup_hour, speed_mph, trims + 1
    FROM (
        SELECT *, min(speed_mph) OVER peers < max(speed_mph) OVER peers
            AND abs(speed_mph - avg(speed_mph) OVER peers) > 3 * stddev_pop(speed_mph) OVER peers AS is_outlier
        FROM passes
        WINDOW peers AS (PARTITION BY is_weekend, pickup_hour))
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY is_weekend, pickup_hour) AND NOT is_outlier),
marked AS (SELECT *, trims = max(trims) OVER (PARTITION BY is_weekend, pickup_hour) AS is_kept FROM passes)
SELECT is_weekend, pickup_hour, count(*) FILTER (trims = 0) AS trip_count, count(*) FILTER (is_kept) AS kept_trips,
    max(trims) AS rounds, avg(speed_mph) FILTER (is_kept) AS mean_mph,
    min(speed_mph) FILTER (is_kept) AS min_mph, max(speed_mph) FILTER (is_kept) AS max_mph
FROM marked
GROUP BY ALL
