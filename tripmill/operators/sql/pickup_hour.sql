SELECT trip_seq, pickup_hour FROM {{with_features:trips}}
