CASE WHEN regexp_full_match($input, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast($input AS DOUBLE))
    THEN try_cast($input AS DOUBLE) END
