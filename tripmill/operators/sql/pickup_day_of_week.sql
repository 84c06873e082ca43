SELECT trip_seq, pickup_day_of_week FROM {{with_features:trips}}
