WITH corrected AS (
    SELECT * EXCLUDE (trip_duration_minutes, speed_mph, fare_per_mile) FROM {{merge_trip_corrections}})
SELECT pickup_hour, pickup_day_of_week, is_weekend, payment_type, fare_amount, trip_distance,
    trip_duration_minutes, speed_mph, fare_per_mile, passenger_count,
    count(*) - count(origin) AS old_facts, count(origin) AS new_facts
FROM (SELECT * FROM {{valid:trips}} UNION ALL BY NAME SELECT * FROM {{valid:corrected}})
GROUP BY ALL
HAVING old_facts <> new_facts
