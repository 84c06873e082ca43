WITH delivered AS {{delivered_text}}
SELECT file_id, record_no, fare_amount, trip_distance, tpep_pickup_datetime, pickup_latitude, pickup_longitude
FROM {{typed_with_coordinates:delivered}}
WHERE {{amounts_in_range}} AND {{in_box:pickup}} AND tpep_pickup_datetime IS NOT NULL
