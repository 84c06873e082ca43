trip_duration_minutes >= 1 AND speed_mph <= 80
