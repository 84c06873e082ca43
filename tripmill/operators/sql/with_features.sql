SELECT *,
    date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 60 AS trip_duration_minutes,
    trip_distance / nullif(trip_duration_minutes / 60, 0) AS speed_mph,
    fare_amount / nullif(trip_distance, 0) AS fare_per_mile,
    hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
    (isodow(tpep_pickup_datetime) - 1)::INTEGER AS pickup_day_of_week,
    coalesce(pickup_day_of_week >= 5, false) AS is_weekend
FROM $input
