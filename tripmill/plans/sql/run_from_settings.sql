WITH clean AS (
    SELECT * FROM gps_trips
    WHERE {{amounts_in_range}} AND {{in_box:pickup}} AND {{in_box:dropoff}} AND tpep_pickup_datetime IS NOT NULL),
outputs AS (
    SELECT 'raw' AS output_name, count(*) AS row_count FROM gps_trips
    UNION ALL SELECT 'clean', count(*) FROM clean
    UNION ALL SELECT 'transformed', count(*) FROM {{valid:clean}}
    UNION ALL SELECT * FROM {{star_sizes:clean}})
SELECT list_position(['raw', 'clean', 'transformed', 'dim_time', 'dim_payment', 'fact_trips'], output_name) AS step, *
FROM outputs
