WITH usual AS {{with_usual_times_only:raw_trips}}
SELECT trip_seq, tpep_pickup_datetime, tpep_dropoff_datetime FROM {{typed_fields:usual}}
