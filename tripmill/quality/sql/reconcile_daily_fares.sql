WITH firsts AS (
    SELECT * EXCLUDE (trip_seq, received_at), min(trip_seq) AS trip_seq FROM {{trips_without_nan}} GROUP BY ALL),
turns AS (
    SELECT trip_seq, fare_amount,
        (abs(fare_amount), vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)::VARCHAR
            AS ride,
        row_number() OVER (PARTITION BY ride, fare_amount ORDER BY trip_seq) AS turn
    FROM firsts
    WHERE fare_amount < 0 OR trip_seq IN (SELECT trip_seq FROM {{valid:trips}})),
cancelled AS (
    SELECT c.trip_seq FROM turns AS c JOIN turns AS r USING (ride, turn) WHERE c.fare_amount > 0 AND r.fare_amount < 0),
fates AS (
    SELECT *, CASE
        WHEN trip_seq NOT IN (SELECT trip_seq FROM firsts) THEN 'repeated'
        WHEN trip_seq IN (SELECT trip_seq FROM cancelled) THEN 'reversed'
        ELSE 'earned' END AS fate
    FROM {{valid:trips}})
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS loaded_trips, sum(fare_amount) AS loaded_fares,
    sum(if(fate = 'repeated', fare_amount, 0)) AS repeated_fares,
    sum(if(fate = 'reversed', fare_amount, 0)) AS reversed_fares,
    count(*) FILTER (fate = 'earned') AS net_trips, sum(if(fate = 'earned', fare_amount, 0)) AS net_fares
FROM fates
GROUP BY pickup_date
