WITH steps(step, rule_name) AS (
    VALUES (1, 'fare'), (2, 'distance'), (3, 'coordinates'), (4, 'required'), (5, 'times'), (6, 'plausible'))
SELECT step, rule_name, count(trip_seq) AS removed,
    ((SELECT count(*) FROM raw_trips) - sum(count(trip_seq)) OVER (ORDER BY step))::BIGINT AS remaining
FROM steps LEFT JOIN {{failed_rules}} ON failed[1] = rule_name
GROUP BY step, rule_name
