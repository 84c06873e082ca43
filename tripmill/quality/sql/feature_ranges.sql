SELECT feature, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
FROM unnest(['trip_duration_minutes', 'speed_mph', 'fare_per_mile', 'pickup_hour', 'pickup_day_of_week']) AS f(feature)
LEFT JOIN {{feature_values}} USING (feature)
GROUP BY feature
