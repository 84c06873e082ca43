SELECT trip_seq, is_weekend FROM {{with_features:trips}}
