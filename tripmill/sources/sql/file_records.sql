-- Every record of the delivered files, with its file's header. The header itself is record 0.
WITH docs AS (SELECT file_id AS doc, body FROM export_files),
joined AS (
    SELECT doc, start_no, string_agg(line, '' ORDER BY line_no) AS record
    FROM (
        SELECT *, max(if(continues, 0, line_no)) OVER (PARTITION BY doc ORDER BY line_no) AS start_no
        FROM {{csv_lines:docs}})
    GROUP BY ALL),
split AS (
    SELECT doc, start_no, {{csv_fields:record}} AS fields
    FROM joined
    WHERE NOT regexp_full_match(record, ' *(\r?\n)?'))
SELECT doc AS file_id, (row_number() OVER in_file - 1)::INTEGER AS record_no, fields,
    first(fields) OVER in_file AS header
FROM split
WINDOW in_file AS (PARTITION BY doc ORDER BY start_no)
