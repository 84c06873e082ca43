SELECT *, date_diff('microsecond', tpep_dropoff_datetime, received_at) / 6e7 AS lag_minutes FROM {{valid:trips}}
