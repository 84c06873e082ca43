SELECT DISTINCT pickup_hour, pickup_day_of_week, is_weekend FROM {{valid:trips}}
