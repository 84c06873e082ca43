-- Trips that have a unique place, with their dense and their positional ids, all from 0.
SELECT *,
    dense_rank() OVER (ORDER BY time_position) - 1 AS time_id,
    dense_rank() OVER (ORDER BY payment_position) - 1 AS payment_id
FROM (
    SELECT *,
        min(row_no) OVER (PARTITION BY pickup_hour, pickup_day_of_week) AS time_position,
        min(row_no) OVER (PARTITION BY payment_type) AS payment_position
    FROM (SELECT *, row_number() OVER (ORDER BY place) - 1 AS row_no FROM $input))
