WITH accepted AS (
    SELECT * FROM {{feed_rows}} WHERE page_no IN (SELECT page_no FROM {{feed_line_report}} WHERE NOT refused)),
typed AS {{typed_fields:accepted}},
placed AS (SELECT *, [page_no, line_no] AS place FROM {{valid:typed}})
SELECT page_no, line_no, time_id, payment_id, fare_amount, trip_distance, trip_duration_minutes,
    speed_mph, fare_per_mile, passenger_count, pickup_hour, pickup_day_of_week, is_weekend, payment_type
FROM {{with_ids:placed}}
