WITH texts AS (
    SELECT * EXCLUDE (remark) REPLACE (
        if(regexp_full_match(r.fare_amount, ' *\$? ?\d+(\.\d+|,\d\d?)? *'),
            replace(trim(r.fare_amount, '$ '), ',', '.'), r.fare_amount) AS fare_amount,
        if(regexp_full_match(r.trip_distance, ' *\d+(\.\d+|,\d\d?)?( ?(mi|mile|miles))? *'),
            replace(trim(r.trip_distance, 'miles '), ',', '.'), r.trip_distance) AS trip_distance),
        {{is_junk_number:r.fare_amount}} AS junk_fare, {{is_junk_number:r.trip_distance}} AS junk_distance
    FROM raw_trips AS r),
mended AS (
    SELECT * EXCLUDE (junk_fare, junk_distance) REPLACE (
        greatest(t.pickup_latitude, t.pickup_longitude) AS pickup_latitude,
        least(t.pickup_latitude, t.pickup_longitude) AS pickup_longitude,
        greatest(t.dropoff_latitude, t.dropoff_longitude) AS dropoff_latitude,
        least(t.dropoff_latitude, t.dropoff_longitude) AS dropoff_longitude),
        concat_ws(',', if(junk_fare, 'fare_amount', NULL), if(junk_distance, 'trip_distance', NULL),
            if(t.pickup_latitude < 0, 'pickup_point', NULL), if(t.dropoff_latitude < 0, 'dropoff_point', NULL))
            AS repairs
    FROM {{typed_with_coordinates:texts}} AS t)
SELECT * FROM mended
WHERE repairs <> '' AND {{in_box:pickup}} AND {{in_box:dropoff}}
    AND trip_seq IN (SELECT trip_seq FROM {{valid:mended}})
