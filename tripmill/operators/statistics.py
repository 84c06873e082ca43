"""Table-level statistics: row counts, validation metrics and feature summaries."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tripmill.functions.expressions import (
    all_of,
    array,
    literal,
    named,
    quoted,
    struct,
    with_columns_once,
)
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.rules import (
    Rules,
    first_failed_rule,
    funnel_counts,
    removed_percent,
)
from tripmill.schema import NUMERIC_FEATURES

_RANGE_AGGREGATES = {"mean_value": "avg", "min_value": "min", "max_value": "max"}
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.selectExpr("count(*) AS row_count")


def rule_funnel(df: DataFrame, rules: Rules) -> DataFrame:
    """Count removed and remaining rows per rule in one scan, attributing removals to the first failed rule."""
    flagged_df = with_columns_once(df, {"_failed": first_failed_rule(rules)})
    steps = array(
        struct(
            step=step,
            rule_name=literal(name),
            removed=f"`removed_by_{name}`",
            remaining=f"`left_after_{name}`",
        )
        for step, name in enumerate(rules, start=1)
    )
    return flagged_df.agg(*named(**funnel_counts(rules, "_failed"))).selectExpr(
        f"inline({steps})"
    )


def removal_summary(df: DataFrame, stages: Mapping[str, Rules]) -> DataFrame:
    """Return initial, removed and final row counts for each successive stage, plus a ``total`` row."""
    cumulative_predicates = accumulate(
        (list(rules.values()) for rules in stages.values()), initial=[]
    )
    remaining_counts = array(
        f"count_if({all_of(predicates)})" for predicates in cumulative_predicates
    )

    def summarize(name: str, start: int, end: int) -> str:
        initial = f"rows_left[{start}]"
        final = f"rows_left[{end}]"
        return struct(
            stage=literal(name),
            initial_rows=initial,
            removed_rows=f"{initial} - {final}",
            final_rows=final,
        )

    summaries = [summarize(name, i, i + 1) for i, name in enumerate(stages)] + [
        summarize("total", 0, len(stages))
    ]
    return (
        df.selectExpr(f"{remaining_counts} AS rows_left")
        .selectExpr(f"inline({array(summaries)})")
        .selectExpr(
            "*", f"{removed_percent('removed_rows', 'initial_rows')} AS removed_pct"
        )
    )


def range_aggregates(features: Sequence[str] = NUMERIC_FEATURES) -> dict[str, str]:
    """Return the ``feature_ranges`` aggregates as metrics for a report to observe while trips are written."""
    return {
        f"{agg_func}_{name}": f"{agg_func}({name})"
        for name in features
        for agg_func in _RANGE_AGGREGATES.values()
    }


def feature_ranges(
    trips: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the mean, minimum and maximum of each feature; all are null for empty input."""

    def summarize(name: str) -> str:
        stats = {
            alias: f"{agg_func}(double({quoted(name)}))"
            for alias, agg_func in _RANGE_AGGREGATES.items()
        }
        return struct(feature=literal(name), **stats)

    return trips.selectExpr(
        f"{array(map(summarize, features))} AS summaries"
    ).selectExpr("inline(summaries)")


def describe_features(trips: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    stats_df = exact_quantiles(
        _unpivot_features(trips, features),
        ["feature"],
        "value",
        _QUARTILES,
        with_moments=True,
    )
    names_df = trips.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode({array(map(literal, features))}) AS feature"
    )
    stat_cols = ("mean_value", "std_value", "min_value", *_QUARTILES, "max_value")
    summary_df = names_df.join(stats_df, "feature", "left")
    return summary_df.selectExpr(
        "feature", "coalesce(value_count, 0) AS trip_count", *stat_cols
    )


def _unpivot_features(trips: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one (``feature``, ``value``) row per trip and feature."""
    pairs = array(
        struct(feature=literal(name), value=f"double({quoted(name)})")
        for name in features
    )
    return trips.selectExpr(f"inline({pairs})")
