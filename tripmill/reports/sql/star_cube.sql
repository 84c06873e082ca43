SELECT grouping(pickup_day_of_week, pickup_hour, payment_type)::INTEGER AS total_level,
    pickup_day_of_week, pickup_hour, payment_type, count(*) AS trip_count, sum(fare_amount) AS fare_sum,
    sum(trip_distance) AS distance_sum, sum(trip_duration_minutes) AS minutes_sum,
    fare_sum / distance_sum AS fare_per_mile, distance_sum / (minutes_sum / 60) AS speed_mph
FROM {{valid:trips}}
GROUP BY CUBE (pickup_day_of_week, pickup_hour, payment_type)
HAVING trip_count > 0
