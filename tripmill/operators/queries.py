"""Standalone queries that run individual pipeline steps against a data directory.

Each query shows the effect of one rule or transformation on a full table, in isolation.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import (
    cleaning,
    features,
    keys,
    ordering,
    parsing,
    rules,
    star,
    statistics,
)
from tripmill.operators.keys import PAYMENT, TIME, Dimension
from tripmill.schema import (
    AMOUNTS,
    COORDINATES,
    FEATURES,
    PICKUP,
    PICKUP_POINT,
    REQUIRED_FIELDS,
    TIMES,
)
from tripmill.sources.tables import read_table, read_valid_trips

_ORDER = ("trip_seq",)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw fares and distances to numbers; malformed values become null."""
    return parsing.coerce_numeric(
        read_table(spark, data_dir, "raw_trips").select("trip_seq", *AMOUNTS), AMOUNTS
    )


def parse_timestamps_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw timestamps in any supported format; malformed values become null."""
    return parsing.parse_timestamps(_read_raw_timestamps(spark, data_dir))


def parse_timestamps_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw timestamps in the usual ``iso_space`` format only; other values become null."""
    return parsing.parse_timestamps(
        _read_raw_timestamps(spark, data_dir), forms=["iso_space"]
    )


def filter_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips with a fare greater than 0 and at most 500."""
    return cleaning.filter_fare(_read_trips(spark, data_dir)).select(
        "trip_seq", "fare_amount"
    )


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips with a distance greater than 0 and at most 100 miles."""
    return cleaning.filter_distance(_read_trips(spark, data_dir)).select(
        "trip_seq", "trip_distance"
    )


def filter_pickup_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips that start inside the city's bounding box."""
    return cleaning.filter_pickup_box(_read_gps_trips(spark, data_dir)).select(
        "trip_seq", *PICKUP_POINT
    )


def filter_trip_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips that start and end inside the city's bounding box."""
    return cleaning.filter_trip_box(_read_gps_trips(spark, data_dir)).select(
        "trip_seq", *COORDINATES
    )


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips with a missing fare, distance or pickup time."""
    return cleaning.drop_missing(_read_trips(spark, data_dir)).select(
        "trip_seq", *REQUIRED_FIELDS
    )


def drop_invalid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows where either timestamp cannot be parsed."""
    return features.drop_invalid_timestamps(_read_raw_timestamps(spark, data_dir))


def filter_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips that last at least one minute and average at most 80 mph."""
    motion_features = ("trip_duration_minutes", "speed_mph")
    trips = features.with_features(_read_trips(spark, data_dir), motion_features)
    return features.filter_plausible(trips).select("trip_seq", *motion_features)


def filter_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fare, distance, pickup point and completeness rules in a single filter."""
    valid_df = rules.filter_all_rules(
        _read_gps_trips(spark, data_dir), rules.cleaning_rules(points=[PICKUP_POINT])
    )
    return valid_df.select("trip_seq", *REQUIRED_FIELDS, *PICKUP_POINT)


def trip_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's signed duration in minutes from pickup to drop-off."""
    return _compute_feature(spark, data_dir, "trip_duration_minutes")


def speed_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's average speed; null if the duration is zero."""
    return _compute_feature(spark, data_dir, "speed_mph")


def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's fare per mile; null if the distance is zero."""
    return _compute_feature(spark, data_dir, "fare_per_mile")


def pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each trip's pickup hour, from 0 to 23."""
    return _compute_feature(spark, data_dir, "pickup_hour")


def pickup_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each trip's pickup day of week, from 0 for Monday to 6 for Sunday."""
    return _compute_feature(spark, data_dir, "pickup_day_of_week")


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips that start on a Saturday or Sunday; false if the pickup time is null."""
    return _compute_feature(spark, data_dir, "is_weekend")


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean and transform stages on raw trips in a single pass."""
    cleaned_df = cleaning.clean_trips(read_table(spark, data_dir, "raw_trips"))
    return features.enrich_trips(cleaned_df).select("trip_seq", *TIMES, *FEATURES)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the current feed."""
    return statistics.row_count(_read_trips(spark, data_dir))


def require_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current feed after validating that it has at least 1,000 rows."""
    return cleaning.require_min_rows(_read_trips(spark, data_dir)).select(
        "trip_seq", "received_at"
    )


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 rows of the current feed for a trial run."""
    return ordering.first_rows(
        _read_trips(spark, data_dir).select("trip_seq", PICKUP, "received_at"),
        5000,
        _ORDER,
    )


def distinct_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pickup time slots (hours of the week) of valid trips."""
    return keys.distinct_members(read_valid_trips(spark, data_dir), TIME)


def distinct_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payment types of valid trips, including null."""
    return keys.distinct_members(read_valid_trips(spark, data_dir), PAYMENT)


def dense_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension with consecutive zero-based surrogate keys, in first-seen order."""
    return keys.dense_surrogate_keys(
        keys.aggregate_member_occurrences(
            read_valid_trips(spark, data_dir), _ORDER, [TIME]
        ),
        TIME,
    )


def positional_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, keying each slot by the zero-based position of its first valid trip."""
    trips = read_valid_trips(spark, data_dir)
    return keys.positional_surrogate_keys(
        trips, keys.aggregate_member_occurrences(trips, _ORDER, [TIME]), TIME, _ORDER
    )


def attach_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the time dimension key to each valid trip."""
    return _attach_dimension_key(read_valid_trips(spark, data_dir), TIME)


def attach_payment_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the payment dimension key to each valid trip; a null payment type also gets a key."""
    return _attach_dimension_key(read_valid_trips(spark, data_dir), PAYMENT)


def attach_keys_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add both dimension keys, numbered from 1, to each valid trip using null-safe inner joins."""
    trips = read_valid_trips(spark, data_dir)
    dimensions = star.build_dimensions(trips, layout=star.StarLayout(first_id=1))
    return star.attach_keys(trips, dimensions, "inner").select(
        "trip_seq", *star.FACT_KEYS
    )


def default_payment_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the default payment member to valid trips loaded without a payment type column."""
    return _attach_dimension_key(
        read_valid_trips(spark, data_dir).select("trip_seq", *FEATURES), PAYMENT
    )


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: two foreign keys and six measures per valid trip, including duplicates."""
    return star.build_star(read_valid_trips(spark, data_dir)).facts


def project_flat_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized fact table: six measures, pickup hour and payment type per valid trip."""
    return star.project_flat_fact(read_valid_trips(spark, data_dir))


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from valid trips and return the facts joined to both dimensions."""
    return star.build_star(
        read_valid_trips(spark, data_dir), carried=_ORDER
    ).resolved_facts()


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def _read_gps_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_trips")


def _read_raw_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_trips").select("trip_seq", *TIMES)


def _compute_feature(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return features.with_features(
        parsing.nan_to_null(_read_trips(spark, data_dir)), [name]
    ).select("trip_seq", name)


def _attach_dimension_key(trips: DataFrame, dimension: Dimension) -> DataFrame:
    dim_table = star.build_dimensions(trips)[dimension]
    return star.attach_keys(trips, {dimension: dim_table}).select(
        "trip_seq", dimension.id, *dimension.member
    )
