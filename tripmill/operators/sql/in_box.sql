$input_latitude BETWEEN 40.4 AND 41.0 AND $input_longitude BETWEEN -74.3 AND -73.5
