SELECT trip_seq, {{unless_nan:speed_mph}} AS speed_mph FROM {{with_features:trips}}
