SELECT * REPLACE (
    {{unless_nan:t.trip_distance}} AS trip_distance,
    {{unless_nan:t.fare_amount}} AS fare_amount,
    {{unless_nan:t.extra}} AS extra,
    {{unless_nan:t.tip_amount}} AS tip_amount,
    {{unless_nan:t.tolls_amount}} AS tolls_amount,
    {{unless_nan:t.total_amount}} AS total_amount)
FROM trips AS t
