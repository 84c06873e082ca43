SELECT trip_seq, fare_amount FROM trips WHERE fare_amount > 0 AND fare_amount <= 500
