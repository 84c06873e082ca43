SELECT * REPLACE (
    {{unless_nan:t.pickup_latitude}} AS pickup_latitude,
    {{unless_nan:t.pickup_longitude}} AS pickup_longitude,
    {{unless_nan:t.dropoff_latitude}} AS dropoff_latitude,
    {{unless_nan:t.dropoff_longitude}} AS dropoff_longitude)
FROM {{valid:gps_trips}} AS t
