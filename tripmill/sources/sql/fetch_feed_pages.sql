WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY page_no ORDER BY attempt)::INTEGER AS requests FROM feed_pages),
endings AS (
    SELECT page_no,
        least(max(requests), 3, min(requests) FILTER (http_status IS NOT NULL)) AS connection_3,
        least(max(requests), 3, min(requests) FILTER (http_status < 400)) AS any_3,
        least(max(requests), 5, min(requests) FILTER (http_status < 400)) AS any_5
    FROM answers
    GROUP BY page_no)
SELECT page_no, policy, requests, http_status, coalesce(http_status < 400, false) AS succeeded,
    if(succeeded, coalesce(strlen(body), 0), NULL) AS body_bytes
FROM (UNPIVOT endings ON connection_3, any_3, any_5 INTO NAME policy VALUE requests)
JOIN answers USING (page_no, requests)
