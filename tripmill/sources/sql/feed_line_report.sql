WITH arrived AS {{downloaded_pages}},
marked AS (
    SELECT *, is_data AND NOT is_long AND {{is_junk_time:tpep_pickup_datetime}} AS is_junk
    FROM {{page_lines:arrived}})
SELECT doc AS page_no, coalesce(max(len(header)), 0)::INTEGER AS header_fields,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (is_data AND is_long) AS long_lines,
    count(*) FILTER (is_data AND len(fields) < len(header)) AS short_lines,
    count(*) FILTER (is_data AND NOT is_long) AS data_rows,
    count(*) FILTER (is_junk) AS junk_pickups,
    count(*) FILTER (is_junk AND {{amounts_in_range}}) > 0 AS refused
FROM arrived LEFT JOIN {{typed_fields:marked}} AS l ON l.page_no = doc
GROUP BY doc
