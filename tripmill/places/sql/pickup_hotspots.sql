WITH RECURSIVE dense AS (
    SELECT floor(pickup_latitude * 2048)::INTEGER AS y, floor(pickup_longitude * 2048)::INTEGER AS x, [y, x] AS cell,
        count(*) AS pickups, sum(pickup_latitude) AS latitudes, sum(pickup_longitude) AS longitudes
    FROM {{valid:gps_trips}}
    WHERE {{in_box:pickup}}
    GROUP BY y, x
    HAVING pickups >= 3),
around AS (
    SELECT cell, [y + step // 3 - 1, x + step % 3 - 1] AS neighbour
    FROM (SELECT *, unnest(range(9))::INTEGER AS step FROM dense)),
touching AS (SELECT * FROM around WHERE neighbour IN (SELECT cell FROM dense)),
areas(cell, area) USING KEY (cell) AS (
    SELECT cell, cell FROM dense
    UNION ALL
    SELECT neighbour, min(changed.area)
    FROM areas AS changed
    JOIN touching ON touching.cell = changed.cell
    JOIN recurring.areas AS held ON held.cell = neighbour AND changed.area < held.area
    GROUP BY neighbour)
SELECT area[1] AS cell_row, area[2] AS cell_col, count(*) AS cells, sum(pickups)::BIGINT AS trip_count,
    sum(latitudes) / trip_count AS latitude, sum(longitudes) / trip_count AS longitude
FROM areas JOIN dense USING (cell)
GROUP BY area
