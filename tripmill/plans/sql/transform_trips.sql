WITH sent AS {{trips_without_nan}}
SELECT * FROM {{valid:sent}}
