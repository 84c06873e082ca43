SELECT typed.* REPLACE (untyped.tpep_dropoff_datetime AS tpep_dropoff_datetime)
FROM (
    SELECT * FROM {{typed_with_coordinates:raw_trips}}
    WHERE {{amounts_in_range}} AND {{in_box:pickup}} AND {{in_box:dropoff}} AND tpep_pickup_datetime IS NOT NULL
) AS typed
JOIN raw_trips AS untyped USING (trip_seq)
