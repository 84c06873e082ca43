-- Every line of each (doc, body) that has one record per line, with its fields by name.
WITH split AS (
    SELECT doc AS page_no, line_no, regexp_full_match(line, ' *(\r?\n)?') AS is_blank,
        {{csv_fields:line}} AS fields
    FROM {{csv_lines:$input}}),
headers AS (
    SELECT page_no, min(line_no) AS header_no, arg_min(fields, line_no) AS header
    FROM split
    WHERE NOT is_blank
    GROUP BY page_no),
headed AS (SELECT *, NOT is_blank AND line_no > header_no AS is_data FROM split LEFT JOIN headers USING (page_no))
SELECT * FROM {{fields_by_name:headed}}
