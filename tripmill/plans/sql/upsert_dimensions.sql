WITH kept AS {{valid:trips}}
SELECT 'time' AS dimension, time_id AS member_id, pickup_hour, pickup_day_of_week, is_weekend,
    NULL::INTEGER AS payment_type, false AS is_new
FROM known_time_slots
UNION ALL
SELECT 'payment', payment_id, NULL, NULL, NULL, payment_type, false FROM known_payment_types
UNION ALL
SELECT 'time',
    (SELECT coalesce(max(time_id), -1) FROM known_time_slots) + row_number() OVER (ORDER BY min(trip_seq)),
    pickup_hour, pickup_day_of_week, is_weekend, NULL, true
FROM kept ANTI JOIN known_time_slots USING (pickup_hour, pickup_day_of_week, is_weekend)
GROUP BY pickup_hour, pickup_day_of_week, is_weekend
UNION ALL
SELECT 'payment',
    (SELECT coalesce(max(payment_id), -1) FROM known_payment_types) + row_number() OVER (ORDER BY min(trip_seq)),
    NULL, NULL, NULL, kept.payment_type, true
FROM kept ANTI JOIN known_payment_types AS p ON kept.payment_type IS NOT DISTINCT FROM p.payment_type
GROUP BY kept.payment_type
