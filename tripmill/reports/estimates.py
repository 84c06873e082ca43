"""Approximate aggregates from mergeable sketches, computed in a single scan with bounded memory.

Global sketches use two-stage aggregation, so that no single task has to merge a sketch from
every input partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.functions.clock import to_date, month_start
from tripmill.functions.expressions import array, double, literal, named
from tripmill.functions.geometry import grid_index
from tripmill.operators.rules import all_not_null
from tripmill.schema import COORDINATES, DERIVED_MEASURES, PICKUP, ROUTE

_SHARD = "spark_partition_id() % 512 AS shard"
# These sizes give a worst-case rank error of about 0.02% and a distinct-count standard error of 0.8%.
_QUANTILE_SKETCH_SIZE = 16384
_DISTINCT_SKETCH_BITS = 14


def feature_quantiles(
    trips: DataFrame,
    features: Sequence[str] = DERIVED_MEASURES,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate the given percentiles of each feature using KLL sketches."""
    sketch_aggs = {
        name: f"kll_sketch_agg_double({name}, {_QUANTILE_SKETCH_SIZE})"
        for name in features
    }
    merge_aggs = {
        name: f"kll_merge_agg_double({name}, {_QUANTILE_SKETCH_SIZE})"
        for name in features
    }
    ranks = array(double(percentile / 100) for percentile in percentiles)
    estimates = ", ".join(
        f"{literal(name)}, kll_sketch_get_quantile_double({name}, {ranks})"
        for name in features
    )
    return (
        trips.selectExpr(_SHARD, *(f"double({name}) AS {name}" for name in features))
        .groupBy("shard")
        .agg(*named(trip_count="count(*)", **sketch_aggs))
        .agg(*named(trip_count="sum(trip_count)", **merge_aggs))
        .filter("trip_count > 0")
        .selectExpr("trip_count", f"explode(map({estimates})) AS (feature, estimates)")
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .selectExpr(
            "feature",
            f"{array(percentiles)}[position] AS pct",
            "trip_count",
            "estimate",
        )
    )


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Return the trip count and a HyperLogLog route sketch per pickup date, excluding trips with a null zone."""
    sketch = f"hll_sketch_agg(xxhash64({', '.join(ROUTE)}), {_DISTINCT_SKETCH_BITS})"
    with_route = trips.filter(all_not_null(ROUTE))
    return with_route.groupBy(*named(pickup_date=to_date(PICKUP))).agg(
        *named(trip_count="count(*)", sketch=sketch)
    )


def distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall by merging the daily sketches."""
    periods = (
        f"map('day', pickup_date, 'month', {month_start('pickup_date')}, 'all', NULL)"
    )
    return (
        daily_sketches.selectExpr(
            "trip_count", "sketch", f"explode({periods}) AS (period, period_start)"
        )
        .groupBy("period", "period_start")
        .agg(
            *named(
                trip_count="sum(trip_count)",
                routes="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def frequent_routes(
    trips: DataFrame, min_share: float = 0.001, cells_per_degree: int = 64
) -> DataFrame:
    """Find grid cell pairs with at least ``min_share`` of all trips using a frequent-items sketch.

    Counts are never underestimated, and are overestimated by at most a third of that share. There are
    no false negatives, but pairs slightly below the threshold may be included.
    """
    cell_cols = ("pickup_row", "pickup_col", "dropoff_row", "dropoff_col")
    route = f"concat_ws(' ', {', '.join(f'string({grid_index(name, cells_per_degree)})' for name in COORDINATES)})"
    max_items_tracked = math.ceil(10 / min_share)
    return (
        trips.selectExpr(_SHARD, f"{route} AS route")
        .groupBy("shard")
        .agg(
            *named(
                trips="count(*)",
                sketch=f"approx_top_k_accumulate(route, {max_items_tracked})",
            )
        )
        # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
        .groupBy(*named(everything="true"))
        .agg(
            *named(
                trips="sum(trips)",
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            )
        )
        .selectExpr(
            "trips", f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))"
        )
        .filter(f"count >= {min_share} * trips")
        .selectExpr(
            *(
                f"int(split_part(item, ' ', {index})) AS {name}"
                for index, name in enumerate(cell_cols, start=1)
            ),
            "count AS trip_count",
        )
    )
