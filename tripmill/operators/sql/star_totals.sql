SELECT time_id, payment_id, pickup_hour, pickup_day_of_week, is_weekend, payment_type,
    count(*) AS trip_count, sum(fare_amount) AS fare_sum, sum(trip_distance) AS distance_sum
FROM {{keyed:$input}}
GROUP BY ALL
