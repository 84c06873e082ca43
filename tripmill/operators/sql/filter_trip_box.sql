SELECT trip_seq, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
FROM gps_trips
WHERE {{in_box:pickup}} AND {{in_box:dropoff}}
