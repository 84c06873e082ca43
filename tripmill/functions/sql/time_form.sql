CASE
    WHEN regexp_full_match(upper($input), ' *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)? *')
        THEN if(contains(upper($input), 'T'), 'iso_t', 'iso_space')
    WHEN regexp_full_match(upper($input), ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M *') THEN 'us_12'
    WHEN regexp_full_match($input, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)? *') THEN 'us_24'
END
