WITH versions AS (
    SELECT *, false AS is_void FROM trips
    UNION ALL BY NAME
    SELECT DISTINCT * FROM trip_corrections WHERE NOT is_void
    UNION ALL BY NAME
    SELECT DISTINCT correction_id, trip_seq, issued_at, is_void FROM trip_corrections WHERE is_void)
SELECT trip_seq, (row_number() OVER in_order)::INTEGER AS version_no, correction_id, is_void,
    issued_at AS valid_from, lead(issued_at) OVER in_order AS valid_to,
    tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, {{unless_nan:v.trip_distance}} AS trip_distance,
    payment_type, {{unless_nan:v.fare_amount}} AS fare_amount,
    coalesce({{amounts_in_range}} AND {{is_plausible}}, false) AS loadable
FROM {{with_features:versions}} AS v
WINDOW in_order AS (PARTITION BY trip_seq ORDER BY issued_at NULLS FIRST, correction_id)
