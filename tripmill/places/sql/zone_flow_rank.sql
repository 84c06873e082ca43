WITH RECURSIVE links AS (
    SELECT pulocationid AS origin, dolocationid AS destination, count(*) AS trips
    FROM {{valid:trips}}
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY ALL),
zones AS (
    SELECT location_id, sum(leaving)::BIGINT AS departures, count(*) OVER () AS n
    FROM (SELECT unnest([origin, destination]) AS location_id, unnest([trips, 0]) AS leaving FROM links)
    GROUP BY location_id),
walk AS (
    SELECT 0 AS step, location_id, departures, 1 / n AS score FROM zones
    UNION ALL
    SELECT step + 1, z.location_id, z.departures,
        0.15 / z.n + 0.85 * (
            coalesce(sum(w.score * m.trips / nullif(w.departures, 0)), 0)
            + sum(sum(if(w.departures = 0, w.score, 0))) OVER () / z.n)
    FROM walk AS w
    JOIN (SELECT * FROM links UNION ALL SELECT location_id, location_id, 0 FROM zones) AS m
        ON m.origin = w.location_id
    JOIN zones AS z ON z.location_id = m.destination
    WHERE step < 200
    GROUP BY step, z.location_id, z.departures, z.n)
SELECT location_id, departures, score FROM walk WHERE step = 200
