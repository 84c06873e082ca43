SELECT DISTINCT time_position AS time_id, pickup_hour, pickup_day_of_week, is_weekend FROM {{keyed:trips}}
