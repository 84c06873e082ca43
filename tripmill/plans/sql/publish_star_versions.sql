WITH january AS (SELECT * FROM trips WHERE received_at < '2019-02-01'),
later AS (SELECT * FROM trips WHERE received_at >= '2019-03-01')
SELECT unnest([1, 2, 4]) AS step, * FROM {{star_totals:january}}
UNION ALL
SELECT 3, * FROM {{star_totals:later}}
