SELECT file_id, record_no, tpep_pickup_datetime, tpep_dropoff_datetime
FROM {{accepted_trips}}
WHERE {{amounts_in_range}} AND tpep_pickup_datetime IS NOT NULL
