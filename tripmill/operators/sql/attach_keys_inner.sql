SELECT trip_seq, time_id + 1 AS time_id, payment_id + 1 AS payment_id FROM {{keyed:trips}}
