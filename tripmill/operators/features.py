"""The transform stage: derived features and trip validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.functions.clock import minutes_between
from tripmill.functions.expressions import with_columns, with_columns_once
from tripmill.functions.values import TIMESTAMP_FORMATS
from tripmill.operators.cleaning import (
    DEFAULT_CLEANING,
    CleaningConfig,
    require_columns,
)
from tripmill.operators.parsing import cast_fields
from tripmill.operators.rules import (
    DEFAULT_LIMITS,
    Limits,
    cleaning_rules,
    filter_all_rules,
    motion_rules,
    all_not_null,
)
from tripmill.schema import DROPOFF, FEATURES, PICKUP, TIMES
from tripmill.storage.report import Report

_DURATION = "trip_duration_minutes"
_OTHER_FEATURES = {
    "speed_mph": f"try_divide(trip_distance, {_DURATION} / 60)",
    "fare_per_mile": "try_divide(fare_amount, trip_distance)",
    "pickup_hour": f"hour({PICKUP})",
    "pickup_day_of_week": f"weekday({PICKUP})",
    "is_weekend": f"coalesce(weekday({PICKUP}) >= 5, false)",
}


def with_features(trips: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add the requested feature columns to typed trips. Requesting speed also adds duration.

    Monday is day 0. Division by zero yields null.
    """
    if _DURATION in features or "speed_mph" in features:
        trips = with_columns_once(trips, {_DURATION: minutes_between(PICKUP, DROPOFF)})
    return with_columns(
        trips, {name: _OTHER_FEATURES[name] for name in features if name != _DURATION}
    )


def drop_invalid_timestamps(
    trips: DataFrame, formats: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """Parse both timestamps and drop the trips in which either is missing or malformed."""
    return cast_fields(trips, TIMES, formats).filter(all_not_null(TIMES))


def filter_plausible(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Keep the trips that are neither too short nor too fast. Requires the feature columns."""
    return trips.filter(limits.plausible())


def enrich_trips(
    clean_df: DataFrame,
    config: CleaningConfig = DEFAULT_CLEANING,
    report: Report | None = None,
) -> DataFrame:
    """Parse the timestamps of cleaned trips, add all features, and drop implausible trips."""
    parsed_df = cast_fields(require_columns(clean_df, TIMES), TIMES, config.time_forms)
    return filter_all_rules(
        with_features(parsed_df), motion_rules(config.limits), report, "transforming"
    )


def filter_valid_trips(
    trips: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    points: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Return the typed trips that pass every rule, with features added; ``points`` must lie in the bounding box.

    Combines the cleaning and transform stages, for both batch and streaming input. Predicates on
    source columns are pushed down to the scan.
    """
    source_rules = {**cleaning_rules(limits, points), "times": all_not_null(TIMES)}
    return filter_plausible(
        with_features(filter_all_rules(trips, source_rules)), limits
    )
