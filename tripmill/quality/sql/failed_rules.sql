-- Each row of the download with the names of the rules that it fails, in order.
WITH marked AS (SELECT *, NOT {{is_missing:tpep_pickup_datetime}} AS has_pickup FROM raw_trips),
typed AS {{typed_with_coordinates:marked}}
SELECT trip_seq,
    if(fare_amount > 0 AND fare_amount <= 500, [], ['fare'])
    || if(trip_distance > 0 AND trip_distance <= 100, [], ['distance'])
    || if({{in_box:pickup}} AND {{in_box:dropoff}}, [], ['coordinates'])
    || if(has_pickup, [], ['required'])
    || if(trip_duration_minutes IS NOT NULL, [], ['times'])
    || if({{is_plausible}}, [], ['plausible']) AS failed
FROM {{with_features:typed}}
