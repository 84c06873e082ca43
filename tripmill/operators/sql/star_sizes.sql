WITH kept AS {{valid:$input}}
SELECT 'dim_time' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT pickup_hour, pickup_day_of_week FROM kept)
UNION ALL SELECT 'dim_payment', count(*) FROM (SELECT DISTINCT payment_type FROM kept)
UNION ALL SELECT 'fact_trips', count(*) FROM kept
