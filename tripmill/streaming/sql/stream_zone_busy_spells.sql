WITH pickups AS (
    SELECT pulocationid, fare_amount, tpep_pickup_datetime AS pickup,
        lag(tpep_pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime) AS previous
    FROM {{valid:trips}}
    WHERE pulocationid IS NOT NULL),
spells AS (
    SELECT *, max(if(pickup <= previous + INTERVAL 10 MINUTE, NULL, pickup))
        OVER (PARTITION BY pulocationid ORDER BY pickup) AS first_pickup
    FROM pickups)
SELECT pulocationid, first_pickup, max(pickup) AS last_pickup, count(*) AS trip_count, sum(fare_amount) AS fare_sum
FROM spells
GROUP BY ALL
