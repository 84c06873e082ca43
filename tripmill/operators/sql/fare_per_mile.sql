SELECT trip_seq, {{unless_nan:fare_per_mile}} AS fare_per_mile FROM {{with_features:trips}}
