WITH fresh AS {{keyed:trips}},
used AS (
    SELECT 'time' AS dimension, time_id AS member_id,
        concat_ws(' ', pickup_hour, pickup_day_of_week, is_weekend) AS meant, count(*) AS counted
    FROM fresh GROUP BY ALL
    UNION ALL SELECT 'payment', payment_id, concat('', payment_type), count(*) FROM fresh GROUP BY ALL),
known AS (
    SELECT 'time' AS dimension, time_id AS member_id,
        concat_ws(' ', pickup_hour, pickup_day_of_week, is_weekend) AS listed
    FROM known_time_slots
    UNION ALL SELECT 'payment', payment_id, concat('', payment_type) FROM known_payment_types)
SELECT dimension, member_id, coalesce(counted, 0) AS facts,
    CASE WHEN facts = 0 THEN 'unused' WHEN listed IS NULL THEN 'orphan' WHEN listed = meant THEN 'ok'
        ELSE 'wrong_member' END AS status
FROM used FULL JOIN known USING (dimension, member_id)
