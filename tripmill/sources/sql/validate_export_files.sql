WITH judged AS (
    SELECT file_id, is_long,
        {{is_junk_number:fare_amount}} OR {{is_junk_number:trip_distance}} AS junk_number,
        {{is_junk_time:tpep_pickup_datetime}} OR {{is_junk_time:tpep_dropoff_datetime}} AS junk_time,
        {{time_form:tpep_pickup_datetime}} AS pickup_form,
        {{time_form:tpep_dropoff_datetime}} AS dropoff_form,
        {{number:fare_amount}} AS fare,
        {{number:trip_distance}} AS miles,
        fare > 0 AND fare <= 500 AND miles > 0 AND miles <= 100
            AND NOT {{is_missing:tpep_pickup_datetime}} AS cleaned
    FROM {{delivered_text}}),
faults AS (
    SELECT file_id, count(*) AS counted, bool_or(is_long) AS long_record, bool_or(junk_number) AS bad_number,
        bool_or(cleaned AND junk_time)
            OR count(DISTINCT pickup_form) FILTER (cleaned) > 1
            OR count(DISTINCT dropoff_form) FILTER (cleaned) > 1 AS bad_time
    FROM judged
    GROUP BY file_id)
SELECT file_id, file_name, coalesce(counted, 0) AS records, records >= 1000 AS meets_minimum,
    CASE
        WHEN header IS NULL THEN 'empty'
        WHEN long_record THEN 'long_record'
        WHEN NOT list_has_all(header, ['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
            'trip_distance', 'payment_type', 'fare_amount']) THEN 'missing_column'
        WHEN bad_number THEN 'bad_number'
        WHEN bad_time THEN 'bad_time'
        ELSE 'ok'
    END AS verdict
FROM export_files
LEFT JOIN (SELECT file_id, header FROM {{file_records}} WHERE record_no = 0) USING (file_id)
LEFT JOIN faults USING (file_id)
