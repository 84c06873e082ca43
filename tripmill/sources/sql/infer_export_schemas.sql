WITH cells AS (
    SELECT *, fields[column_no] AS cell, record_no > 0 AND NOT {{is_missing:cell}} AS is_given
    FROM (
        SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1)::INTEGER AS column_no
        FROM {{file_records}}
        WHERE len(fields) <= len(header)))
SELECT file_id, column_no, column_name,
    CASE
        WHEN NOT bool_or(is_given) THEN 'empty'
        WHEN bool_and({{number:cell}} IS NOT NULL AND NOT regexp_matches(cell, '[.eE]')) FILTER (is_given)
            THEN 'integer'
        WHEN bool_and({{number:cell}} IS NOT NULL) FILTER (is_given) THEN 'double'
        WHEN bool_and({{wall_clock:cell}} IS NOT NULL) FILTER (is_given)
            AND count(DISTINCT {{time_form:cell}}) FILTER (is_given) = 1 THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (record_no > 0 AND NOT is_given) AS missing_values
FROM cells
GROUP BY file_id, column_no, column_name
