-- The data records of the delivered files as text, over-long ones included.
WITH all_records AS {{file_records}}
SELECT * FROM {{fields_by_name:all_records}} WHERE record_no > 0
