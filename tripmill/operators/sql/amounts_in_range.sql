fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
