"""The cleaning stage, its individual filters and its input validation checks."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tripmill.errors import (
    MissingColumnError,
    SettingsError,
    TooFewRowsError,
    require_choice,
)
from tripmill.functions import values
from tripmill.functions.expressions import all_of, named, quoted, with_columns
from tripmill.functions.values import TIMESTAMP_FORMATS
from tripmill.operators.parsing import nan_to_null, cast_fields, parse_error_expr
from tripmill.operators.rules import (
    BOTH_ENDS,
    DEFAULT_LIMITS,
    Limits,
    Rules,
    cleaning_rules,
    filter_all_rules,
)
from tripmill.schema import (
    COORDINATES,
    DROPOFF,
    FIELD_TYPES,
    PICKUP,
    PICKUP_POINT,
    REQUIRED_FIELDS,
)
from tripmill.storage.report import Report

log = logging.getLogger(__name__)

_CLEANED_FIELDS = tuple(name for name in FIELD_TYPES if name != DROPOFF)


@dataclass(frozen=True)
class CleaningConfig:
    """Configuration for the cleaning stage.

    ``box`` selects the bounding box check: ``both_ends`` (skipped for any source or file that lacks a
    coordinate column), ``pickup`` (requires the pickup coordinate columns) or ``off``. ``junk_pickup``
    controls how a malformed pickup timestamp in an otherwise valid row is handled: ``drop`` the row,
    ``fail`` the job, or reject its entire page or file (``refuse_batch``). ``extra_rules`` are SQL
    predicates applied after the built-in rules.

    With ``uniform_times``, cleaning leaves both timestamps as strings and only checks that the pickup is
    present. The transform stage then parses each column with the format inferred from its first clean value.
    """

    limits: Limits = DEFAULT_LIMITS
    box: str = "both_ends"
    time_forms: Sequence[str] = TIMESTAMP_FORMATS
    junk_pickup: str = "drop"
    extra_rules: Mapping[str, str] = field(default_factory=dict)
    uniform_times: bool = False

    def __post_init__(self) -> None:
        require_choice("box", self.box, ("both_ends", "pickup", "off"))
        require_choice(
            "junk_pickup", self.junk_pickup, ("drop", "fail", "refuse_batch")
        )
        if not self.time_forms:
            raise SettingsError("time_forms must name at least one form")
        for fmt in self.time_forms:
            require_choice("time_forms", fmt, TIMESTAMP_FORMATS)
        if self.uniform_times and self.junk_pickup != "drop":
            raise SettingsError(
                "uniform_times reads no pickup while cleaning, so junk_pickup must be 'drop'"
            )

    def rules_for(self, df: DataFrame) -> Rules:
        """Return the cleaning rules that apply given the columns in ``df``."""
        points = _get_bounding_box_points(df, self.box)
        check_per_file = points == BOTH_ENDS and "has_coordinates" in df.columns
        per_file_rules = (
            {"coordinates": self.limits.in_box_where_present()}
            if check_per_file
            else {}
        )
        return {
            **cleaning_rules(self.limits, points),
            **per_file_rules,
            **self.extra_rules,
        }


DEFAULT_CLEANING = CleaningConfig()


def clean_trips(
    raw_df: DataFrame,
    config: CleaningConfig = DEFAULT_CLEANING,
    report: Report | None = None,
) -> DataFrame:
    """Cast the numeric fields and pickup timestamp, and keep the rows that pass the cleaning rules.

    The drop-off timestamp is left unchanged for the transform stage. No shuffle is required.
    """
    rules = config.rules_for(require_columns(raw_df, REQUIRED_FIELDS))
    if config.junk_pickup == "fail":
        # Include the rules in the condition so that a dropped row never raises, regardless of filter order.
        error_expr = parse_error_expr(PICKUP, "_pickup_text")
        strict_exprs = {
            PICKUP: f"if({_only_pickup_is_malformed(rules)}, {error_expr}, {PICKUP})"
        }
        typed_df = with_columns(
            _cast_fields_keeping_raw(raw_df, config), strict_exprs
        ).drop("_pickup_text")
    elif config.uniform_times and dict(raw_df.dtypes)[PICKUP] == "string":
        numeric_fields = [name for name in _CLEANED_FIELDS if name != PICKUP]
        typed_df = with_columns(
            cast_fields(raw_df, numeric_fields),
            {PICKUP: values.null_if_missing(PICKUP)},
        )
    else:
        typed_df = cast_fields(raw_df, _CLEANED_FIELDS, config.time_forms)
    return nan_to_null(filter_all_rules(typed_df, rules, report, "cleaning"))


def find_batches_with_malformed_pickups(
    raw_df: DataFrame, batch_col: str, config: CleaningConfig = DEFAULT_CLEANING
) -> DataFrame:
    """Return the ``batch_col`` values that have a malformed pickup timestamp in an otherwise valid row."""
    pickup_text = f"CAST({PICKUP} AS STRING)"
    unparsed_df = raw_df.filter(
        f"{values.wall_clock(pickup_text, config.time_forms)} IS NULL"
    )
    return (
        _cast_fields_keeping_raw(unparsed_df, config)
        .filter(_only_pickup_is_malformed(config.rules_for(raw_df)))
        .groupBy(batch_col)
        .agg(*named(junk_pickups="count(*)"))
    )


def filter_fare(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Keep the trips whose fare is in range."""
    return trips.filter(limits.fare())


def filter_distance(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Keep the trips whose distance is in range."""
    return trips.filter(limits.distance())


def filter_pickup_box(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Keep the trips that start in the bounding box. Requires the pickup coordinate columns."""
    return trips.filter(limits.in_box(*_get_bounding_box_points(trips, "pickup")))


def filter_trip_box(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Keep the trips that start and end in the bounding box, or all trips if a coordinate column is missing."""
    return trips.filter(limits.in_box(*_get_bounding_box_points(trips, "both_ends")))


def drop_missing(
    trips: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop the trips in which any of ``columns`` is null or NaN."""
    return require_columns(trips, columns).dropna(subset=list(columns))


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` if it has all ``columns`` (case-sensitive); raise otherwise."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise MissingColumnError(
            f"the source lacks {missing_cols}; it has {df.columns}"
        )
    return df


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from ``df``, raising if any is missing."""
    return require_columns(df, columns).selectExpr(*map(quoted, columns))


def require_min_rows(df: DataFrame, min_rows: int = 1000) -> DataFrame:
    """Return ``df`` if it has at least ``min_rows`` rows; raise otherwise.

    ``take`` stops scanning partitions once it has enough rows, so a large source costs only one task.
    """
    if min_rows:
        require_count(len(df.selectExpr("true").take(min_rows)), min_rows)
    return df


def require_count(row_count: int, min_rows: int) -> None:
    """Raise if a source's known row count is below ``min_rows``."""
    if row_count < min_rows:
        raise TooFewRowsError(
            f"the source has {row_count} rows; a load needs {min_rows}"
        )


def _get_bounding_box_points(df: DataFrame, box_mode: str) -> Sequence[Sequence[str]]:
    if box_mode == "off":
        return ()
    if box_mode == "pickup":
        require_columns(df, PICKUP_POINT)
        return (PICKUP_POINT,)
    missing_cols = [name for name in COORDINATES if name not in df.columns]
    if missing_cols:
        log.warning(
            "the coordinate rule is skipped, because the source lacks %s", missing_cols
        )
        return ()
    return BOTH_ENDS


def _cast_fields_keeping_raw(raw_df: DataFrame, config: CleaningConfig) -> DataFrame:
    with_raw_pickup_df = with_columns(
        raw_df, {"_pickup_text": f"CAST({PICKUP} AS STRING)"}
    )
    return cast_fields(with_raw_pickup_df, _CLEANED_FIELDS, config.time_forms)


def _only_pickup_is_malformed(rules: Rules) -> str:
    is_malformed = f"{PICKUP} IS NULL AND NOT {values.is_missing('_pickup_text')}"
    return all_of(
        [is_malformed, *(rule for name, rule in rules.items() if name != "required")]
    )
