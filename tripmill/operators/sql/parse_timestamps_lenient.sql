SELECT trip_seq, tpep_pickup_datetime, tpep_dropoff_datetime FROM {{typed_fields:raw_trips}}
