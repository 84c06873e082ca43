"""Fleet reports: net vehicle flow by zone and peak concurrent trips."""

from pyspark.sql import DataFrame

from tripmill.functions.clock import to_date, period_start
from tripmill.functions.expressions import (
    array,
    named,
    over,
    struct,
    sum_preceding,
    with_columns,
)
from tripmill.schema import DROPOFF, PICKUP


def hourly_balance(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per zone and hour, with cumulative net arrivals since midnight."""
    events = (
        struct(location_id="pulocationid", moment=PICKUP, arrives=False),
        struct(location_id="dolocationid", moment=DROPOFF, arrives=True),
    )
    daily_window = over(["location_id", to_date("hour_start")], ["hour_start"])
    return (
        trips.selectExpr(f"inline({array(events)})")
        .filter("location_id IS NOT NULL")
        .selectExpr(
            "location_id",
            "arrives",
            f"{period_start('moment', '1 hour')} AS hour_start",
        )
        .groupBy("location_id", "hour_start")
        .agg(*named(departures="count_if(NOT arrives)", arrivals="count_if(arrives)"))
        .selectExpr("*", "arrivals - departures AS net_arrivals")
        .selectExpr("*", f"sum(net_arrivals) {daily_window} AS net_since_midnight")
    )


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the first pickup time at which it occurs.

    A trip is active from pickup (inclusive) to drop-off (exclusive). Concurrency is a global running
    sum, computed hierarchically so that no single task processes every event. Each interval is reduced
    to its net change and its peak relative to its starting count: first per timestamp, then per ten
    seconds, then per day.
    """
    events = trips.selectExpr(
        f"posexplode(array({PICKUP}, {DROPOFF})) AS (ends, period)"
    )
    deltas = events.groupBy("period").agg(
        *named(started="count_if(ends = 0)", net="sum(1 - 2 * ends)")
    )
    intervals = deltas.selectExpr(
        "*", "if(started > 0, net, NULL) AS peak", "period AS peak_at"
    )
    days = _merge_intervals(_merge_intervals(intervals, "10 seconds"), "1 day")
    return days.selectExpr(
        f"{to_date('period')} AS pickup_date",
        "started AS trips_started",
        f"{sum_preceding('net', [], ['period'])} + peak AS peak_trips",
        "peak_at",
    ).filter("trips_started > 0")


def _merge_intervals(intervals: DataFrame, duration: str) -> DataFrame:
    """Roll up consecutive intervals into time buckets of the given ``duration``."""
    bucketed = intervals.selectExpr(
        "*", f"{period_start('period', duration)} AS longer"
    )
    rebased = with_columns(
        bucketed, {"peak": f"{sum_preceding('net', ['longer'], ['period'])} + peak"}
    )
    aggs = named(
        started="sum(started)",
        net="sum(net)",
        peak="max(peak)",
        peak_at="min(if(peak = highest, peak_at, NULL))",
    )
    with_max_peak = rebased.selectExpr("*", f"max(peak) {over(['longer'])} AS highest")
    return (
        with_max_peak.groupBy("longer").agg(*aggs).withColumnRenamed("longer", "period")
    )
