SELECT trip_seq, trip_duration_minutes, speed_mph FROM {{with_features:trips}} WHERE {{is_plausible}}
