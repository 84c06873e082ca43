CASE WHEN NOT isnan($input) THEN $input END
