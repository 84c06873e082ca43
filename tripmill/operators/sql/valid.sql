SELECT * FROM {{with_features:$input}} WHERE {{amounts_in_range}} AND {{is_plausible}}
