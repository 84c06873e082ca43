SELECT trip_seq, pickup_latitude, pickup_longitude FROM gps_trips WHERE {{in_box:pickup}}
