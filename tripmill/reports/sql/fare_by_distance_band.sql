SELECT list_filter([1, 2, 5, 10, 20, 100], lambda miles: trip_distance <= miles)[1] AS band_max_miles,
    passenger_count, count(*) AS trip_count, avg(fare_amount) AS mean_fare,
    sum(fare_amount) / sum(trip_distance) AS pooled_fare_per_mile, median(fare_per_mile) AS median_fare_per_mile
FROM {{valid:trips}}
GROUP BY band_max_miles, passenger_count
