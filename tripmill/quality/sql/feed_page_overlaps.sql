WITH neighbours AS (
    SELECT page_no, lag(page_no) OVER (ORDER BY page_no) AS page_before FROM (SELECT DISTINCT page_no FROM feed_pages)),
sent AS (
    SELECT page_no,
        [tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, payment_type, fare_amount]
            AS content,
        row_number() OVER (PARTITION BY page_no, content) AS turn
    FROM {{feed_rows}})
SELECT a.page_no, count(*) AS data_rows, count(b.turn) AS repeated_rows
FROM sent AS a
JOIN neighbours USING (page_no)
LEFT JOIN sent AS b ON b.page_no = page_before AND b.content IS NOT DISTINCT FROM a.content AND b.turn = a.turn
GROUP BY a.page_no
