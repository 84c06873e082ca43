WITH ends AS (
    SELECT unnest([pulocationid, dolocationid]) AS location_id,
        date_trunc('hour', unnest([tpep_pickup_datetime, tpep_dropoff_datetime])) AS hour_start,
        unnest([-1, 1]) AS change
    FROM {{valid:trips}})
SELECT location_id, hour_start, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
    sum(change)::BIGINT AS net_arrivals,
    sum(sum(change)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT
        AS net_since_midnight
FROM ends
WHERE location_id IS NOT NULL
GROUP BY location_id, hour_start
