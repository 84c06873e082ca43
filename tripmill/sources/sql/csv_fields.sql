-- The fields of one record, which may still have its line ending.
list_transform(
    regexp_extract_all(regexp_replace($input, '\r?\n$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field))
