NOT {{is_missing:$input}} AND {{wall_clock:$input}} IS NULL
