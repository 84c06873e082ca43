WITH arrived AS (
    SELECT page_no AS doc, body
    FROM (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY attempt) <= 3)
    WHERE http_status < 400
    QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY attempt) = 1),
sent AS (
    SELECT *,
        {{unless_missing:l.tpep_pickup_datetime}} AS pickup, {{unless_missing:l.tpep_dropoff_datetime}} AS dropoff
    FROM {{page_lines:arrived}} AS l
    WHERE is_data AND NOT is_long),
clean AS (SELECT * FROM {{typed_fields:sent}} WHERE {{amounts_in_range}} AND pickup IS NOT NULL),
firsts AS (
    SELECT arg_min(pickup, [page_no, line_no]) AS pickup, arg_min(dropoff, [page_no, line_no]) AS dropoff FROM clean),
forms AS (
    SELECT if({{is_junk_time:pickup}}, 'mixed', {{time_form:pickup}}) AS pickup_form,
        if({{is_junk_time:dropoff}}, 'mixed', {{time_form:dropoff}}) AS dropoff_form
    FROM firsts),
uniform AS (
    SELECT * FROM clean, forms
    WHERE pickup_form IN ('mixed', {{time_form:pickup}}) AND dropoff_form IN ('mixed', {{time_form:dropoff}})),
placed AS (SELECT *, [page_no, line_no] AS place FROM {{valid:uniform}})
SELECT page_no, line_no, pickup_form, dropoff_form, time_id + 1 AS time_id, payment_position + 1 AS payment_id,
    fare_amount, trip_distance, trip_duration_minutes, speed_mph, fare_per_mile, passenger_count,
    pickup_hour, pickup_day_of_week, is_weekend, payment_type
FROM {{with_ids:placed}}
