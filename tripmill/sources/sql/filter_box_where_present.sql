SELECT file_id, record_no, has_coordinates AS box_applied,
    pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
FROM {{delivered_trips}}
WHERE NOT has_coordinates OR ({{in_box:pickup}} AND {{in_box:dropoff}})
