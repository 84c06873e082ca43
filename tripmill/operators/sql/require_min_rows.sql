SELECT trip_seq, received_at FROM trips
