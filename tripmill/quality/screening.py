"""Quarantine invalid rows and report rejections by rule, vendor and day."""

from pyspark.sql import DataFrame

from tripmill.functions import values
from tripmill.functions.clock import to_date
from tripmill.functions.expressions import all_of, named, over, with_columns
from tripmill.operators.features import with_features
from tripmill.operators.parsing import cast_fields
from tripmill.operators.rules import (
    BOTH_ENDS,
    DEFAULT_LIMITS,
    Limits,
    Rules,
    all_failed_rules,
    all_rules,
    all_not_null,
)
from tripmill.operators.statistics import rule_funnel
from tripmill.schema import COORDINATES, PICKUP, REQUIRED_FIELDS, TIMES
from tripmill.storage.folder import TableFolder

_VALIDATED_FIELDS = (*REQUIRED_FIELDS, *TIMES, *COORDINATES)


def download_funnel(raw_df: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Count the raw, untyped rows removed by and remaining after each rule."""
    return rule_funnel(_prepare_for_validation(raw_df), _download_rules(limits))


def quarantine(
    raw_df: DataFrame, folder: TableFolder, limits: Limits = DEFAULT_LIMITS
) -> tuple[DataFrame, DataFrame]:
    """Write raw rows to the ``screened/outcome=rejected`` and ``=accepted`` partitions, and return both.

    Rows keep their original strings so they can be repaired and replayed. Rejected rows also include
    ``first_rule`` and ``failed_rules``. A single write ensures each row lands in exactly one partition.
    """
    typed_df = _prepare_for_validation(raw_df.selectExpr("*", "struct(*) AS original"))
    validated_df = typed_df.selectExpr(
        "original", f"{all_failed_rules(_download_rules(limits))} AS failed_rules"
    ).selectExpr(
        "substring_index(failed_rules, ',', 1) AS first_rule",
        "failed_rules",
        "original.*",
        "if(failed_rules = '', 'accepted', 'rejected') AS outcome",
    )
    stored_df = folder.replace("screened", validated_df, partition_by="outcome").frame
    rejected_df, accepted_df = (
        stored_df.filter(f"outcome = '{outcome}'")
        for outcome in ("rejected", "accepted")
    )
    return rejected_df.drop("outcome"), accepted_df.select(raw_df.columns)


def rule_overlap(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the count and share of each vendor's rows for each combination of rule violations."""
    violation_flags = named(
        bad_fare=f"({limits.fare()}) IS NOT TRUE",
        bad_distance=f"({limits.distance()}) IS NOT TRUE",
        bad_times=f"NOT ({all_not_null(TIMES)})",
        too_short=f"(trip_duration_minutes < {limits.min_minutes}) IS TRUE",
        too_fast=f"(trip_duration_minutes > 0 AND NOT isnan(speed_mph) AND speed_mph > {limits.max_mph}) IS TRUE",
    )
    counts_df = (
        with_features(trips)
        .groupBy("vendorid", *violation_flags)
        .agg(*named(trip_count="count(*)"))
    )
    return counts_df.selectExpr(
        "*", f"trip_count / sum(trip_count) {over(['vendorid'])} AS vendor_share"
    )


def daily_removal_alerts(
    trips: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    baseline_days: int = 7,
    min_received: int = 20,
    factor: int = 2,
) -> DataFrame:
    """Return each vendor's daily rejection rate, with ``alert`` set above ``factor`` times the trailing baseline."""
    valid_count = f"count_if({all_of(all_rules(limits).values())})"
    daily_counts = (
        with_features(trips)
        .groupBy("vendorid", *named(received_date=to_date("received_at")))
        .agg(*named(received="count(*)", removed=f"count(*) - {valid_count}"))
    )
    window_frame = f"RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"
    baseline_window = over(["vendorid"], ["unix_date(received_date)"], window_frame)
    # Compare the rates by cross-multiplying, using decimals to avoid precision loss and overflow.
    exceeds_threshold = (
        "CAST(removed AS DECIMAL(18)) * received_before"
        f" > CAST({factor} * removed_before AS DECIMAL(18)) * received"
    )
    return daily_counts.selectExpr(
        "*",
        f"sum(received) {baseline_window} AS received_before",
        f"sum(removed) {baseline_window} AS removed_before",
    ).selectExpr(
        *daily_counts.columns,
        "removed / received AS removed_share",
        "removed_before / received_before AS baseline_share",
        f"(received >= {min_received} AND {exceeds_threshold}) IS TRUE AS alert",
    )


def _download_rules(limits: Limits) -> Rules:
    """Return the rules for raw data, where a malformed pickup time passes ``required`` but fails ``times``."""
    return {**all_rules(limits, BOTH_ENDS), "required": "has_pickup"}


def _prepare_for_validation(raw_df: DataFrame) -> DataFrame:
    flagged_df = with_columns(
        raw_df, {"has_pickup": f"NOT {values.is_missing(PICKUP)}"}
    )
    return with_features(cast_fields(flagged_df, _VALIDATED_FIELDS))
