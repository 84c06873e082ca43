WITH arrived AS {{downloaded_pages}}
SELECT page_no, line_no,
    {{unless_missing:l.tpep_pickup_datetime}} AS tpep_pickup_datetime,
    {{unless_missing:l.tpep_dropoff_datetime}} AS tpep_dropoff_datetime,
    {{unless_missing:l.passenger_count}} AS passenger_count,
    {{unless_missing:l.trip_distance}} AS trip_distance,
    {{unless_missing:l.payment_type}} AS payment_type,
    {{unless_missing:l.fare_amount}} AS fare_amount
FROM {{page_lines:arrived}} AS l
WHERE is_data AND NOT is_long
