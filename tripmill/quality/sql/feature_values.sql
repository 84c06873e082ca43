SELECT
    unnest(['trip_duration_minutes', 'speed_mph', 'fare_per_mile', 'pickup_hour', 'pickup_day_of_week']) AS feature,
    unnest([trip_duration_minutes, speed_mph, fare_per_mile, pickup_hour, pickup_day_of_week]) AS x,
    tpep_pickup_datetime
FROM {{valid:trips}}
