CASE WHEN {{time_form:$input}} IS NOT NULL AND NOT regexp_matches($input, '^ *0000|/0000') THEN
    try_strptime(
        replace(regexp_replace(upper(trim($input)), '(Z|[+-]\d\d:\d\d)$', ''), 'T', ' '),
        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f',
         '%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
END
