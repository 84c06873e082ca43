WITH usual AS (
    SELECT pulocationid, dolocationid, quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3
    FROM {{valid:trips}}
    GROUP BY ALL
    HAVING count(*) >= 20)
SELECT trip_seq, pulocationid, dolocationid, fare_amount, q1, q3, if(fare_amount > q3, 'high', 'low') AS side
FROM {{valid:trips}} JOIN usual USING (pulocationid, dolocationid)
WHERE fare_amount > q3 + 3 * (q3 - q1) OR fare_amount < q1 - 3 * (q3 - q1)
