SELECT trip_seq, min(time_id) AS time_id, min(payment_id) AS payment_id, fare_amount, trip_distance,
    trip_duration_minutes, speed_mph, fare_per_mile, passenger_count
FROM {{valid:trips}} AS t
JOIN known_time_slots USING (pickup_hour, pickup_day_of_week, is_weekend)
JOIN known_payment_types AS p ON t.payment_type IS NOT DISTINCT FROM p.payment_type
GROUP BY ALL
