WITH later AS (SELECT * FROM trips WHERE received_at >= '2019-03-01')
SELECT * FROM {{star_totals:later}}
