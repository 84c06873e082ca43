WITH days AS (
    SELECT vendorid, received_at::DATE AS received_date, count(*) AS received,
        count(*) - count(*) FILTER ({{amounts_in_range}} AND {{is_plausible}}) AS removed
    FROM {{with_features:trips}}
    GROUP BY ALL)
SELECT d.*, d.removed / d.received AS removed_share, sum(b.removed) / sum(b.received) AS baseline_share,
    coalesce(d.received >= 20 AND d.removed * sum(b.received) > 2 * sum(b.removed) * d.received, false) AS alert
FROM days AS d
LEFT JOIN days AS b
    ON b.vendorid IS NOT DISTINCT FROM d.vendorid AND d.received_date - b.received_date BETWEEN 1 AND 7
GROUP BY d.vendorid, d.received_date, d.received, d.removed
