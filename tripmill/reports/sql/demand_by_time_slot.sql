SELECT pickup_hour, pickup_day_of_week, is_weekend, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER () AS trip_share, sum(coalesce(passenger_count, 0))::BIGINT AS passengers,
    sum(fare_amount) AS fare_sum, avg(trip_distance) AS mean_distance,
    avg(trip_duration_minutes) AS mean_minutes, avg(speed_mph) AS mean_mph
FROM {{valid:trips}}
GROUP BY pickup_hour, pickup_day_of_week, is_weekend
