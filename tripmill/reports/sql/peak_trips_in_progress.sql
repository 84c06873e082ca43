WITH events AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment, unnest([1, -1]) AS change
    FROM {{valid:trips}}),
levels AS (SELECT *, sum(change) OVER (ORDER BY moment)::BIGINT AS under_way FROM events)
SELECT moment::DATE AS pickup_date, count(*) AS trips_started, max(under_way) AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE change = 1
GROUP BY ALL
