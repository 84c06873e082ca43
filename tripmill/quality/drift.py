"""Month-over-month drift in feature distributions.

The gap between two months at a value is the difference between their empirical CDFs at that value.
A histogram gives the exact gap at the end of each value range, and an upper bound within the range.
Only ranges whose bound exceeds the largest gap so far are refined, which avoids sorting the trips.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.functions import histogram
from tripmill.functions.clock import month_start
from tripmill.functions.expressions import (
    array,
    literal,
    named,
    over,
    sum_preceding,
    with_columns,
)
from tripmill.operators.joins import join_lookup
from tripmill.schema import DERIVED_MEASURES, PICKUP
from tripmill.session import get_max_task_rows
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_BINS_PER_DOUBLING = 256
_COMPARISON_KEYS = ("feature_no", "month_start")
_SUMMARY_COLUMNS = ("trip_count", "previous_count", "mean_value", "previous_mean")
_PERIOD_FILTERS = {"later": "month = month_start", "earlier": "month < month_start"}


def monthly_drift(
    trips: DataFrame, features: Sequence[str] = DERIVED_MEASURES
) -> DataFrame:
    """Return both means and ``max_gap`` for each feature and pair of consecutive months with trips.

    ``max_gap`` is the exact Kolmogorov-Smirnov distance between the two months.
    """
    values = trips.selectExpr(
        f"{month_start(PICKUP)} AS month",
        *(f"double({name}) AS {name}" for name in features),
    )
    values = values.selectExpr(
        "month", f"posexplode({array(features)}) AS (feature_no, _value)"
    )
    values = with_columns(
        values, {"cell": histogram.log_scale_bin("_value", _BINS_PER_DOUBLING)}
    )

    ranges = _checkpoint_ranges(
        _prune_ranges(_build_initial_ranges(values), _COMPARISON_KEYS)
    )
    while ranges.figures["open"]:
        ranges = _checkpoint_ranges(
            ranges.frame.filter("NOT is_open").unionByName(
                _split_ranges(values, ranges)
            )
        )
    return (
        ranges.frame.groupBy(*_COMPARISON_KEYS, *_SUMMARY_COLUMNS)
        .agg(*named(max_gap="max(max_gap)"))
        .selectExpr(
            f"{array(map(literal, features))}[feature_no] AS feature",
            "* EXCEPT (feature_no)",
        )
    )


def _build_initial_ranges(values: DataFrame) -> DataFrame:
    """Build one range per histogram bin and comparison. Each month is compared with the previous and the next."""
    bins = values.groupBy("feature_no", "month", "cell").agg(
        *named(trips="count(*)", total="sum(_value)", **histogram.BOUND_AGGREGATES)
    )
    count_aggs = {
        period: f"sum(if({condition}, trips, 0))"
        for period, condition in _PERIOD_FILTERS.items()
    }
    sum_aggs = {
        f"{period}_total": f"sum(if({condition}, total, 0))"
        for period, condition in _PERIOD_FILTERS.items()
    }
    window = over(_COMPARISON_KEYS)
    initial_stats = {
        "trip_count": f"sum(later) {window}",
        "previous_count": f"sum(earlier) {window}",
        "mean_value": f"try_divide(sum(later_total) {window}, sum(later) {window})",
        "previous_mean": f"try_divide(sum(earlier_total) {window}, sum(earlier) {window})",
        "later_below": "0L",
        "earlier_below": "0L",
        "max_gap": "0d",
    }
    paired_bins = (
        bins.selectExpr(
            "*", "explode(array(month, add_months(month, 1))) AS month_start"
        )
        .groupBy(*_COMPARISON_KEYS, "cell")
        .agg(*named(_low="min(_low)", _high="max(_high)", **count_aggs, **sum_aggs))
    )
    return (
        with_columns(paired_bins, initial_stats)
        .filter("trip_count > 0 AND previous_count > 0")
        .drop(*sum_aggs)
    )


def _split_ranges(values: DataFrame, ranges: MaterializedDataFrame) -> DataFrame:
    """Split each open range into distinct values, or into linear bins if it exceeds the per-task row limit."""
    open_ranges = ranges.frame.filter("is_open").selectExpr(
        "*",
        "_low AS parent",
        "explode(array(month_start, add_months(month_start, -1))) AS month",
    )
    sub_bin = f"if(later + earlier > {get_max_task_rows(values.sparkSession)}, {histogram.LINEAR_BIN}, _value)"
    parent_cols = (
        *_COMPARISON_KEYS,
        *_SUMMARY_COLUMNS,
        "cell",
        "parent",
        "later_below",
        "earlier_below",
        "max_gap",
    )
    subranges = (
        join_lookup(
            values,
            MaterializedDataFrame(open_ranges, 2 * ranges.figures["open"]),
            ["feature_no", "month", "cell"],
        )
        .filter(histogram.IN_RANGE)
        .groupBy(*parent_cols, *named(part=sub_bin))
        .agg(
            *named(
                **histogram.BOUND_AGGREGATES,
                **{
                    period: f"count_if({condition})"
                    for period, condition in _PERIOD_FILTERS.items()
                },
            )
        )
    )
    return _prune_ranges(subranges, [*_COMPARISON_KEYS, "parent"]).drop(
        "parent", "part"
    )


def _prune_ranges(ranges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Keep the open ranges and each partition's last range, which carries the largest gap so far."""
    offsets = {
        f"{period}_below": f"{period}_below + {sum_preceding(period, partition_cols, ['_low'])}"
        for period in _PERIOD_FILTERS
    }
    window_exprs = {
        "max_gap": f"greatest(max_gap, max({_cdf_gap_after('later', 'earlier')}) {over(partition_cols)})",
        "is_last": f"_low = max(_low) {over(partition_cols)}",
    }
    upper_bound = (
        f"greatest({_cdf_gap_after('later', '0')}, {_cdf_gap_after('0', 'earlier')})"
    )
    return (
        with_columns(with_columns(ranges, offsets), window_exprs)
        .selectExpr(
            "*",
            f"{histogram.HAS_MULTIPLE_VALUES} AND {upper_bound} > max_gap AS is_open",
        )
        .filter("is_open OR is_last")
        .drop("is_last")
    )


def _cdf_gap_after(later_count: str, earlier_count: str) -> str:
    """Return SQL for the CDF gap after accumulating the given number of each month's trips in a range."""
    return f"abs((later_below + {later_count}) / trip_count - (earlier_below + {earlier_count}) / previous_count)"


def _checkpoint_ranges(ranges: DataFrame) -> MaterializedDataFrame:
    return checkpoint(ranges, open="count_if(is_open)")
