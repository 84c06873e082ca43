-- The rows of a text table with their six trip fields typed.
SELECT * REPLACE (
    {{wall_clock:t.tpep_pickup_datetime}} AS tpep_pickup_datetime,
    {{wall_clock:t.tpep_dropoff_datetime}} AS tpep_dropoff_datetime,
    {{whole_number:t.passenger_count}} AS passenger_count,
    {{number:t.trip_distance}} AS trip_distance,
    {{whole_number:t.payment_type}} AS payment_type,
    {{number:t.fare_amount}} AS fare_amount)
FROM $input AS t
