SELECT DISTINCT * EXCLUDE (trip_seq, received_at) FROM {{trips_without_nan}}
