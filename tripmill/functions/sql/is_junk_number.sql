NOT {{is_missing:$input}} AND {{number:$input}} IS NULL
