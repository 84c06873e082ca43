WITH names AS (
    SELECT unnest(range(10)) AS field_no,
        unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'payment_type',
            'fare_amount', 'pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude'])
            AS column_name),
texts AS (
    SELECT trip_seq, unnest(range(10)) AS field_no, unnest([*COLUMNS(* EXCLUDE (trip_seq, remark))]) AS cell
    FROM raw_trips),
readings AS (
    SELECT trip_seq, unnest(range(10)) AS field_no, unnest([*COLUMNS(* EXCLUDE (trip_seq))]) AS reading
    FROM (SELECT trip_seq, COLUMNS(* EXCLUDE (trip_seq, remark))::VARCHAR FROM {{typed_with_coordinates:raw_trips}}))
SELECT column_name,
    count(trip_seq) FILTER ({{is_missing:cell}}) AS missing_values,
    count(trip_seq) FILTER (NOT {{is_missing:cell}} AND reading IS NULL) AS junk_values,
    count(reading) AS readable_values,
    count(DISTINCT if(reading = '-0.0', '0.0', reading)) AS distinct_values,
    max(length(cell))::INTEGER AS max_length
FROM names LEFT JOIN (SELECT * FROM texts JOIN readings USING (trip_seq, field_no)) USING (field_no)
GROUP BY column_name
