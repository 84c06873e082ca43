SELECT * EXCLUDE (fields, header, is_long, has_coordinates) FROM {{delivered_trips}}
