SELECT * FROM gps_trips
