WITH days AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count, sum(fare_amount) AS fare_sum
    FROM {{valid:trips}}
    GROUP BY ALL)
SELECT d.*,
    sum(b.fare_sum) FILTER (d.pickup_date - b.pickup_date < 7) / 7 AS fare_7day_mean,
    sum(b.fare_sum) FILTER (b.pickup_date >= date_trunc('month', d.pickup_date)) AS fare_month_to_date,
    d.fare_sum / sum(b.fare_sum) FILTER (d.pickup_date - b.pickup_date = 7) AS week_ratio
FROM days AS d
JOIN days AS b ON b.pulocationid IS NOT DISTINCT FROM d.pulocationid AND b.pickup_date <= d.pickup_date
GROUP BY d.pulocationid, d.pickup_date, d.trip_count, d.fare_sum
