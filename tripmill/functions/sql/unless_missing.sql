CASE WHEN NOT {{is_missing:$input}} THEN $input END
