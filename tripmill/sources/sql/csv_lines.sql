-- Every line of each (doc, body) with its ending, and whether it starts inside a quoted field.
SELECT *,
    coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
        PARTITION BY doc ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) % 2 = 1 AS continues
FROM (
    SELECT doc, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (
        SELECT doc, regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '[^\n]*\n|[^\n]+') AS lines
        FROM $input))
