SELECT trip_seq, failed[1] AS first_rule, array_to_string(failed, ',') AS failed_rules,
    raw_trips.* EXCLUDE (trip_seq)
FROM {{failed_rules}} JOIN raw_trips USING (trip_seq)
WHERE len(failed) > 0
