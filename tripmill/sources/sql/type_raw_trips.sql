WITH texts AS (SELECT * EXCLUDE (remark), [*COLUMNS(* EXCLUDE (trip_seq, remark))] AS cells FROM raw_trips),
typed AS (
    SELECT *, [UNPACK(COLUMNS(* EXCLUDE (trip_seq, cells))::VARCHAR)] AS readings
    FROM {{typed_with_coordinates:texts}})
SELECT * EXCLUDE (cells, readings),
    len(list_filter(cells, lambda cell, i: NOT {{is_missing:cell}} AND readings[i] IS NULL))::INTEGER AS junk_fields
FROM typed
