SELECT trip_seq, trip_distance,
    2 * 3958.8 * asin(sqrt(
        sin(radians(dropoff_latitude - pickup_latitude) / 2) ^ 2
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
            * sin(radians(dropoff_longitude - pickup_longitude) / 2) ^ 2)) AS straight_miles,
    trip_distance / straight_miles AS detour_ratio,
    if(detour_ratio < 0.9, 'too_short', 'detour') AS finding
FROM {{valid:gps_trips}}
WHERE if({{in_box:pickup}} AND {{in_box:dropoff}}, straight_miles >= 0.1 AND detour_ratio NOT BETWEEN 0.9 AND 3, false)
