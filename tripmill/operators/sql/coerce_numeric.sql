SELECT trip_seq, fare_amount, trip_distance FROM {{typed_fields:raw_trips}}
