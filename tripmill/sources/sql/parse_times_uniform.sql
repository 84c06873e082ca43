WITH times AS (
    SELECT file_id, record_no,
        {{unless_missing:tpep_pickup_datetime}} AS pickup, {{unless_missing:tpep_dropoff_datetime}} AS dropoff
    FROM {{delivered_text}}
    WHERE NOT is_long),
firsts AS (
    SELECT file_id, arg_min(pickup, record_no) AS pickup, arg_min(dropoff, record_no) AS dropoff
    FROM times
    GROUP BY file_id),
forms AS (
    SELECT file_id,
        if({{is_junk_time:pickup}}, 'mixed', {{time_form:pickup}}) AS pickup_form,
        if({{is_junk_time:dropoff}}, 'mixed', {{time_form:dropoff}}) AS dropoff_form
    FROM firsts)
SELECT file_id, record_no, pickup_form, dropoff_form,
    if(pickup_form IN ('mixed', {{time_form:pickup}}), {{wall_clock:pickup}}, NULL) AS tpep_pickup_datetime,
    if(dropoff_form IN ('mixed', {{time_form:dropoff}}), {{wall_clock:dropoff}}, NULL) AS tpep_dropoff_datetime,
    (pickup IS NOT NULL AND tpep_pickup_datetime IS NULL)
        OR (dropoff IS NOT NULL AND tpep_dropoff_datetime IS NULL) AS departs
FROM times JOIN forms USING (file_id)
