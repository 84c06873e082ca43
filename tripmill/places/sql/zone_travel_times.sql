WITH RECURSIVE links AS (
    SELECT pulocationid AS origin, dolocationid AS destination, median(trip_duration_minutes) AS minutes
    FROM {{valid:trips}}
    WHERE origin <> destination
    GROUP BY ALL
    HAVING count(*) >= 3),
paths(origin, destination, minutes) USING KEY (origin, destination) AS (
    SELECT * FROM links
    UNION ALL
    SELECT p.origin, l.destination, min(p.minutes + l.minutes)
    FROM paths AS p
    JOIN links AS l ON l.origin = p.destination AND l.destination <> p.origin
    LEFT JOIN recurring.paths AS held ON held.origin = p.origin AND held.destination = l.destination
    WHERE held.minutes IS NULL OR p.minutes + l.minutes < held.minutes
    GROUP BY ALL)
SELECT origin AS from_location_id, destination AS to_location_id,
    paths.minutes AS shortest_minutes, links.minutes AS direct_minutes
FROM paths LEFT JOIN links USING (origin, destination)
