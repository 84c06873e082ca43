SELECT 'raw' AS output_name, count(*) AS row_count, 1 AS written_by_run FROM trips
UNION ALL SELECT 'clean', count(*), 1 FROM trips WHERE {{amounts_in_range}} AND tpep_pickup_datetime IS NOT NULL
UNION ALL SELECT 'transformed', count(*), 2 FROM {{valid:trips}}
UNION ALL SELECT *, 2 FROM {{star_sizes:trips}}
