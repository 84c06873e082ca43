"""Mergeable quantile sketches as DataFrames (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts non-negative values in buckets of equal relative width. Its size does not depend on
the number of values, and merging only sums counts, so the result is deterministic regardless of
partitioning or retries. Sketches can be persisted and merged incrementally with those of new data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripmill.functions.expressions import double, named

RELATIVE_ERROR = 0.005
# Values at or below this threshold are treated as zero.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = double((1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR))


def sketch(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Build a sketch of ``value`` per group, as rows of ``keys``, ``bucket`` and ``n``. Null values are ignored."""
    bucket = f"int(ceil(log({_BUCKET_GROWTH_FACTOR}, greatest({value} / {double(MIN_INDEXABLE_VALUE)}, 1))))"
    return (
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, *named(bucket=bucket))
        .agg(*named(n="count(*)"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained or independently built sketches into one sketch per ``keys`` group."""
    return sketches.groupBy(*keys, "bucket").agg(*named(n="sum(n)"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge sketches by ``keys`` and return the count ``n`` and one quantile estimate per probability.

    Each estimate lies between the two values adjacent to its rank, within ``RELATIVE_ERROR``.
    """

    def build_quantile_expr(q: float) -> str:
        bucket = f"floor(percentile(bucket, {double(q)}, n))"
        return f"if({bucket} = 0, 0, {double(MIN_INDEXABLE_VALUE)} * 2 * pow({_BUCKET_GROWTH_FACTOR}, {bucket}) / ({_BUCKET_GROWTH_FACTOR} + 1))"

    return sketches.groupBy(*keys).agg(
        *named(
            n="sum(n)",
            **{name: build_quantile_expr(q) for name, q in probabilities.items()},
        )
    )
