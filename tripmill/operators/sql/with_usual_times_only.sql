SELECT * REPLACE (
    if({{time_form:t.tpep_pickup_datetime}} = 'iso_space', t.tpep_pickup_datetime, NULL) AS tpep_pickup_datetime,
    if({{time_form:t.tpep_dropoff_datetime}} = 'iso_space', t.tpep_dropoff_datetime, NULL) AS tpep_dropoff_datetime)
FROM $input AS t
