SELECT row_number() OVER (ORDER BY trip_seq) AS row_no, trip_seq, tpep_pickup_datetime, received_at
FROM trips
QUALIFY row_no <= 5000
