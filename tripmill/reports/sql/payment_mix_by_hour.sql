SELECT is_weekend, pickup_hour, payment_type, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER same_hour AS trip_share,
    sum(fare_amount) / sum(sum(fare_amount)) OVER same_hour AS fare_share,
    sum(tip_amount) FILTER (has_tip) / sum(fare_amount) FILTER (has_tip) AS tip_rate
FROM (SELECT *, {{unless_nan:tip_amount}} >= 0 AS has_tip FROM {{valid:trips}})
GROUP BY is_weekend, pickup_hour, payment_type
WINDOW same_hour AS (PARTITION BY is_weekend, pickup_hour)
