SELECT trip_seq, trip_distance FROM trips WHERE trip_distance > 0 AND trip_distance <= 100
