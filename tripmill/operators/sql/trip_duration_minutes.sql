SELECT trip_seq, trip_duration_minutes FROM {{with_features:trips}}
