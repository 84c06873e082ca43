SELECT DISTINCT correction_id, trip_seq, issued_at, is_void, {{unless_nan:t.fare_amount}} AS old_fare,
    if(is_void, NULL, {{unless_nan:c.fare_amount}}) AS new_fare
FROM trip_corrections AS c JOIN trips AS t USING (trip_seq)
WHERE issued_at BETWEEN received_at - INTERVAL 1 DAY AND received_at + INTERVAL 7 DAY
