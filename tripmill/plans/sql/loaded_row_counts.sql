SELECT * FROM {{star_sizes:gps_trips}}
