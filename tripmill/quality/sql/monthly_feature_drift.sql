WITH dated AS (
    SELECT feature, x, date_trunc('month', tpep_pickup_datetime)::DATE AS own_month
    FROM {{feature_values}}
    WHERE feature NOT LIKE 'pickup%'),
sides AS (
    SELECT feature, x, own_month AS month_start, true AS is_later FROM dated
    UNION ALL SELECT feature, x, (own_month + INTERVAL 1 MONTH)::DATE, false FROM dated),
shares AS (
    SELECT *,
        sum(is_later::INT) OVER up_to / sum(is_later::INT) OVER whole
        - sum(1 - is_later::INT) OVER up_to / sum(1 - is_later::INT) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY feature, month_start), up_to AS (PARTITION BY feature, month_start ORDER BY x))
SELECT feature, month_start, count(*) FILTER (is_later) AS trip_count,
    count(*) FILTER (NOT is_later) AS previous_count, avg(x) FILTER (is_later) AS mean_value,
    avg(x) FILTER (NOT is_later) AS previous_mean, max(abs(gap)) AS max_gap
FROM shares
GROUP BY feature, month_start
HAVING trip_count > 0 AND previous_count > 0
