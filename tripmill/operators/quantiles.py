"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead
builds a histogram in a first scan to locate the narrow value range containing each target rank. A second
scan shuffles only the values inside those ranges. Any range that exceeds the per-task row limit is first
split into finer bins, repeatedly if necessary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripmill.functions import histogram
from tripmill.functions.expressions import (
    double,
    named,
    over,
    sum_preceding,
    with_columns,
)
from tripmill.operators.joins import join_lookup
from tripmill.session import get_max_task_rows
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

MOMENTS = ("mean_value", "std_value", "min_value", "max_value")

_BINS_PER_DOUBLING = 32
_IS_UNRESOLVED = histogram.HAS_MULTIPLE_VALUES


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    quantiles: Mapping[str, float],
    totals: Mapping[str, str] | None = None,
    with_moments: bool = False,
) -> DataFrame:
    """Return one row per group with its ``value_count`` and a column for each of ``quantiles``.

    Quantile p is interpolated linearly at position p * (n - 1) of the n sorted values. Rows where
    ``value_expr`` is null or NaN are excluded. ``totals`` specifies additive aggregates, such as
    sums and counts, to compute in the same scan. ``with_moments`` also adds ``MOMENTS`` from that scan.
    """
    totals = {"value_count": "count(*)", **(totals or {})}
    probabilities = list(quantiles.values())
    values_df = with_columns(df, {"_value": f"CAST({value_expr} AS DOUBLE)"}).dropna(
        subset="_value"
    )
    values_df = with_columns(
        values_df, {"_cell": histogram.log_scale_bin("_value", _BINS_PER_DOUBLING)}
    )

    ranges = _checkpoint_target_ranges(
        _build_initial_ranges(values_df, keys, totals, with_moments), probabilities
    )
    while ranges.figures["largest_open"] > get_max_task_rows(df.sparkSession):
        ranges = _checkpoint_target_ranges(
            _split_ranges(values_df, ranges, keys, histogram.LINEAR_BIN), probabilities
        )
    resolved_ranges = (
        _split_ranges(values_df, ranges, keys, "_value")
        if ranges.figures["open"]
        else ranges.frame
    )
    return resolved_ranges.groupBy(*keys).agg(
        *named(
            **{
                name: f"max({name})"
                for name in (*totals, *(MOMENTS if with_moments else ()))
            }
        ),
        *named(**{name: _interpolate_quantile(p) for name, p in quantiles.items()}),
    )


def _build_initial_ranges(
    values_df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, str],
    with_moments: bool,
) -> DataFrame:
    """Build ranges with bounds (``_low``, ``_high``), a row count (``_size``) and a rank offset (``_below``)."""
    moments = (
        {"_mean": "avg(_value)", "_variance": "var_pop(_value)"} if with_moments else {}
    )
    bins = values_df.groupBy(*keys, "_cell").agg(
        *named(_size="count(*)", **histogram.BOUND_AGGREGATES, **totals, **moments)
    )
    group_totals = {name: f"sum({name}) {over(keys)}" for name in totals}
    ranges = with_columns(
        bins, {"_below": sum_preceding("_size", keys, ["_cell"]), **group_totals}
    )
    return _pool_moments(ranges, over(keys)) if with_moments else ranges


def _pool_moments(ranges: DataFrame, window: str) -> DataFrame:
    """Pool moments using within- and between-range variance, avoiding the precision loss of a raw sum of squares."""
    squared_deviations = (
        f"sum(_size * (_variance + pow(_mean - mean_value, 2))) {window}"
    )
    with_mean_df = with_columns(
        ranges, {"mean_value": f"sum(_size * _mean) {window} / value_count"}
    )
    pooled_exprs = {
        "std_value": f"sqrt(try_divide({squared_deviations}, value_count - 1))",
        "min_value": f"min(_low) {window}",
        "max_value": f"max(_high) {window}",
    }
    return with_columns(with_mean_df, pooled_exprs).drop("_mean", "_variance")


def _checkpoint_target_ranges(
    ranges: DataFrame, probabilities: Sequence[float]
) -> MaterializedDataFrame:
    """Checkpoint the ranges that contain a target rank. ``open`` counts those with multiple distinct values."""
    has_target_rank = " OR ".join(
        _contains_rank(round_fn, p)
        for p in probabilities
        for round_fn in ("floor", "ceil")
    )
    return checkpoint(
        ranges.filter(has_target_rank),
        open=f"count_if({_IS_UNRESOLVED})",
        largest_open=f"coalesce(max(if({_IS_UNRESOLVED}, _size, 0)), 0)",
    )


def _split_ranges(
    values_df: DataFrame,
    ranges: MaterializedDataFrame,
    keys: Sequence[str],
    bin_expr: str,
) -> DataFrame:
    """Split each unresolved range into one subrange per distinct value of ``bin_expr``."""
    unresolved_ranges = MaterializedDataFrame(
        ranges.frame.filter(_IS_UNRESOLVED), ranges.figures["open"]
    )
    inherited_cols = [
        name for name in ranges.frame.columns if name not in ("_size", "_low", "_high")
    ]
    subranges = (
        join_lookup(
            values_df.selectExpr(*keys, "_cell", "_value"),
            unresolved_ranges,
            [*keys, "_cell"],
        )
        .filter(histogram.IN_RANGE)
        .groupBy(*inherited_cols, *named(_part=bin_expr))
        .agg(*named(_size="count(*)", **histogram.BOUND_AGGREGATES))
    )
    rank_offset = f"_below + {sum_preceding('_size', [*keys, '_below'], ['_part'])}"
    refined_ranges = with_columns(subranges, {"_below": rank_offset}).drop("_part")
    return ranges.frame.filter(f"NOT ({_IS_UNRESOLVED})").unionByName(refined_ranges)


def _quantile_position(p: float) -> str:
    return f"{double(p)} * (value_count - 1)"


def _contains_rank(round_fn: str, p: float) -> str:
    rank = f"{round_fn}({_quantile_position(p)})"
    return f"({rank} >= _below AND {rank} < _below + _size)"


def _interpolate_quantile(p: float) -> str:
    lower, upper = (
        f"max(if({_contains_rank(round_fn, p)}, _low, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({_quantile_position(p)} % 1))"
