-- The valid rows of a typed table, with ids in the order of trip_seq.
WITH placed AS (SELECT *, trip_seq AS place FROM {{valid:$input}})
SELECT * FROM {{with_ids:placed}}
