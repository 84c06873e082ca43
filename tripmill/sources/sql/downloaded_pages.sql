SELECT page_no AS doc, body
FROM (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY attempt) <= 3)
WHERE http_status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY attempt) = 1 AND http_status < 400
