SELECT * REPLACE (nullif(remark, '') AS remark) FROM {{typed_with_coordinates:raw_trips}}
