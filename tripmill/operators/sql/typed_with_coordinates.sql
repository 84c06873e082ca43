-- The rows of a text table with their trip fields and coordinates typed.
SELECT * REPLACE (
    {{number:t.pickup_latitude}} AS pickup_latitude,
    {{number:t.pickup_longitude}} AS pickup_longitude,
    {{number:t.dropoff_latitude}} AS dropoff_latitude,
    {{number:t.dropoff_longitude}} AS dropoff_longitude)
FROM {{typed_fields:$input}} AS t
