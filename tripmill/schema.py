"""Trip column names and types shared across jobs."""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

TIMES = (PICKUP, DROPOFF)
TRIP_FIELDS = (
    *TIMES,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
)
AMOUNTS = ("fare_amount", "trip_distance")
REQUIRED_FIELDS = (*AMOUNTS, PICKUP)
PICKUP_POINT = ("pickup_latitude", "pickup_longitude")
DROPOFF_POINT = ("dropoff_latitude", "dropoff_longitude")
COORDINATES = (*PICKUP_POINT, *DROPOFF_POINT)
ROUTE = ("pulocationid", "dolocationid")

FIELD_TYPES = {
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "payment_type": "int",
    "fare_amount": "double",
    **dict.fromkeys(COORDINATES, "double"),
}

DERIVED_MEASURES = ("trip_duration_minutes", "speed_mph", "fare_per_mile")
TIME_SLOT = ("pickup_hour", "pickup_day_of_week", "is_weekend")
FEATURES = (*DERIVED_MEASURES, *TIME_SLOT)
NUMERIC_FEATURES = (*DERIVED_MEASURES, "pickup_hour", "pickup_day_of_week")
MEASURES = (*AMOUNTS, *DERIVED_MEASURES, "passenger_count")
