SELECT trip_seq, 1::BIGINT AS payment_id, 'unknown' AS payment_type FROM {{valid:trips}}
