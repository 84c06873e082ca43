"""Derive hourly speed bounds from the data by sigma clipping until convergence."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tripmill.functions.expressions import array, double, named
from tripmill.storage.folder import TableFolder

_GROUPS = range(48)
_GROUP_NO = "24 * int(is_weekend) + pickup_hour"
# Retain speeds exactly on the boundary, regardless of floating-point error in the standard deviation.
_TOLERANCE_FACTOR = 1 + 1e-12


@dataclass
class _ClipBounds:
    """A group's current clipping bounds. Moments are computed about ``centre`` for numerical stability."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0
    trims: int = 0

    def narrow(self, stats: Row, num_stddevs: float) -> bool:
        """Tighten the bounds using the retained speeds' ``stats``; return whether another iteration is needed."""
        if stats.min_mph == stats.max_mph:
            return False
        variance = stats.mean_square - stats.mean_offset**2
        self.centre += stats.mean_offset
        if variance < 1e-3 * stats.mean_offset**2:
            return True
        margin = num_stddevs * math.sqrt(variance) * _TOLERANCE_FACTOR
        low = max(stats.min_mph, self.centre - margin)
        high = min(stats.max_mph, self.centre + margin)
        if (low, high) == (stats.min_mph, stats.max_mph):
            return False
        self.low, self.high, self.trims = low, high, self.trims + 1
        return True


def trim_speed_outliers(trips: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Return speed statistics after iterative sigma clipping, for each weekday and weekend hour.

    Trips are scanned once and aggregated to counts per distinct speed. A group's retained speeds always form
    an interval, so each iteration is one aggregation over the unconverged groups, returning at most 48 rows.
    """
    speed_counts = trips.groupBy(*named(group_no=_GROUP_NO), "speed_mph").agg(
        *named(trips="count(*)")
    )
    speeds = (
        TableFolder.scratch(trips.sparkSession, "speed-limits")
        .replace("speeds", speed_counts)
        .frame
    )
    bounds = {group_no: _ClipBounds() for group_no in _GROUPS}
    unconverged = bounds
    while unconverged:
        stats = {
            row.group_no: row for row in _compute_moments(speeds, unconverged).collect()
        }
        unconverged = {
            group: bounds[group]
            for group, row in stats.items()
            if bounds[group].narrow(row, num_stddevs)
        }
    return _compute_moments(speeds, bounds).selectExpr(
        "group_no >= 24 AS is_weekend",
        "group_no % 24 AS pickup_hour",
        "trip_count",
        "kept_trips",
        f"{array(group_bounds.trims for group_bounds in bounds.values())}[group_no] AS rounds",
        "centre + mean_offset AS mean_mph",
        "min_mph",
        "max_mph",
    )


def _compute_moments(speeds: DataFrame, bounds: Mapping[int, _ClipBounds]) -> DataFrame:
    def build_lookup_expr(name: str) -> str:
        entries = (
            double(getattr(bounds[group], name)) if group in bounds else "double(NULL)"
            for group in _GROUPS
        )
        return f"{array(entries)}[group_no] AS {name}"

    bounds_filter = "FILTER (WHERE speed_mph >= low AND speed_mph <= high)"
    moment_aggs = named(
        centre="max(centre)",
        trip_count="sum(trips)",
        kept_trips=f"sum(trips) {bounds_filter}",
        mean_offset=f"sum(trips * (speed_mph - centre)) {bounds_filter} / sum(trips) {bounds_filter}",
        mean_square=f"sum(trips * (speed_mph - centre) * (speed_mph - centre)) {bounds_filter} / sum(trips) {bounds_filter}",
        min_mph=f"min(speed_mph) {bounds_filter}",
        max_mph=f"max(speed_mph) {bounds_filter}",
    )
    speeds_with_bounds = speeds.selectExpr(
        "*", *map(build_lookup_expr, ("low", "high", "centre"))
    )
    return (
        speeds_with_bounds.filter("centre IS NOT NULL")
        .groupBy("group_no")
        .agg(*moment_aggs)
    )
