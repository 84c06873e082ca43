WITH clean AS (
    SELECT * FROM gps_trips WHERE {{amounts_in_range}} AND {{in_box:pickup}} AND tpep_pickup_datetime IS NOT NULL),
kept AS {{valid:clean}},
stages(stage, initial_rows, final_rows) AS (
    SELECT 'clean', (SELECT count(*) FROM gps_trips), (SELECT count(*) FROM clean)
    UNION ALL SELECT 'transform', (SELECT count(*) FROM clean), (SELECT count(*) FROM kept)
    UNION ALL SELECT 'total', (SELECT count(*) FROM gps_trips), (SELECT count(*) FROM kept))
SELECT stage, initial_rows, initial_rows - final_rows AS removed_rows, final_rows,
    floor(1000 * removed_rows / nullif(initial_rows, 0) + 0.5) / 10 AS removed_pct
FROM stages
