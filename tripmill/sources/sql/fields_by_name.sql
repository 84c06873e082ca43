SELECT *,
    fields[list_position(header, 'tpep_pickup_datetime')] AS tpep_pickup_datetime,
    fields[list_position(header, 'tpep_dropoff_datetime')] AS tpep_dropoff_datetime,
    fields[list_position(header, 'passenger_count')] AS passenger_count,
    fields[list_position(header, 'trip_distance')] AS trip_distance,
    fields[list_position(header, 'payment_type')] AS payment_type,
    fields[list_position(header, 'fare_amount')] AS fare_amount,
    fields[list_position(header, 'pickup_latitude')] AS pickup_latitude,
    fields[list_position(header, 'pickup_longitude')] AS pickup_longitude,
    fields[list_position(header, 'dropoff_latitude')] AS dropoff_latitude,
    fields[list_position(header, 'dropoff_longitude')] AS dropoff_longitude,
    nullif(fields[list_position(header, 'remark')], '') AS remark,
    len(fields) > len(header) AS is_long,
    list_has_all(header, ['pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude'])
        AS has_coordinates
FROM $input
