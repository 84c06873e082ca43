SELECT trip_seq, payment_id, payment_type FROM {{keyed:trips}}
