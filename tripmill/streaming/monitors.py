"""Streaming aggregations over trips.

All use partial aggregation before the shuffle, so a busy zone does not cause task skew, and state size
grows with the number of time periods and zones rather than the number of trips.
"""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.clock import to_date, month_start, period_start
from tripmill.functions.expressions import named, over
from tripmill.operators.features import filter_valid_trips, with_features
from tripmill.operators.joins import join_lookup
from tripmill.operators.rules import (
    DEFAULT_LIMITS,
    Limits,
    all_rules,
    first_failed_rule,
)
from tripmill.quality.lateness import with_lag
from tripmill.schema import DROPOFF, PICKUP
from tripmill.storage.folder import TableFolder
from tripmill.storage.workspace import checkpoint
from tripmill.streaming.runtime import StreamJob
from tripmill.streaming.sinks import overwrite_to, upsert_to

_TRIP_FARE_AGGREGATES = {"trip_count": "count(*)", "fare_sum": "sum(fare_amount)"}


def outcome_counts(
    trips: DataFrame, folder: TableFolder, limits: Limits = DEFAULT_LIMITS
) -> StreamJob:
    """Count trips by received date, vendor and ``outcome`` (the first failed rule, or ``kept``)."""
    outcome_expr = f"coalesce({first_failed_rule(all_rules(limits))}, 'kept')"
    group_keys = named(
        received_date=to_date("received_at"), vendorid="vendorid", outcome=outcome_expr
    )
    return overwrite_to(
        with_features(trips).groupBy(*group_keys).agg(*named(trip_count="count(*)")),
        folder,
        "outcomes",
    )


def hourly_demand(
    trips: DataFrame, folder: TableFolder, limits: Limits = DEFAULT_LIMITS
) -> StreamJob:
    """Aggregate valid trips and fares by pickup zone and hour. Late trips update their pickup hour's totals."""
    totals = (
        with_lag(filter_valid_trips(trips, limits))
        .selectExpr("*", f"{period_start(PICKUP, '1 hour')} AS hour_start")
        .groupBy("pulocationid", "hour_start")
        .agg(*named(**_TRIP_FARE_AGGREGATES, late_trips="count_if(lag_minutes > 1440)"))
    )
    return upsert_to(totals, folder, "hourly_demand", ["pulocationid"], "hour_start")


def sliding_speed(
    trips: DataFrame,
    zones: DataFrame,
    folder: TableFolder,
    limits: Limits = DEFAULT_LIMITS,
) -> StreamJob:
    """Compute average speed per district over a one-hour window that slides every 15 minutes.

    Only trips reported within an hour are included.
    """
    districts = checkpoint(zones.selectExpr("location_id AS pulocationid", "district"))
    on_time_trips = with_lag(filter_valid_trips(trips, limits)).filter(
        "lag_minutes >= 0 AND lag_minutes <= 60"
    )
    totals = (
        join_lookup(on_time_trips, districts, ["pulocationid"], "left")
        .withColumn("window_start", F.window(DROPOFF, "60 minutes", "15 minutes").start)
        .groupBy("district", "window_start")
        .agg(
            *named(
                trip_count="count(*)",
                speed_mph="sum(trip_distance) / (sum(trip_duration_minutes) / 60)",
            )
        )
    )
    return upsert_to(totals, folder, "district_speed", ["district"], "window_start")


def busy_spells(
    trips: DataFrame,
    folder: TableFolder,
    limits: Limits = DEFAULT_LIMITS,
    gap_minutes: int = 10,
) -> StreamJob:
    """Sessionize pickups by zone, starting a new session after a gap longer than ``gap_minutes``.

    Pickups in a tumbling window of that length always belong to the same session, so the stream keeps
    only each window's totals and first and last pickup, and windows are merged into sessions on read.
    Unlike a session window, this avoids shuffling all of a zone's trips to one task and stores only what
    each micro-batch changed.
    """
    window_totals = (
        filter_valid_trips(trips, limits)
        .filter("pulocationid IS NOT NULL")
        .selectExpr("*", f"{period_start(PICKUP, f'{gap_minutes} minutes')} AS period")
        .groupBy("pulocationid", "period")
        .agg(
            *named(
                first_pickup=f"min({PICKUP})",
                last_pickup=f"max({PICKUP})",
                **_TRIP_FARE_AGGREGATES,
            )
        )
    )
    job = upsert_to(window_totals, folder, "pickup_periods", ["pulocationid"], "period")
    return dataclasses.replace(
        job, read=lambda: _merge_intervals(job.read(), gap_minutes)
    )


def _merge_intervals(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge intervals into sessions within each month, then across month boundaries.

    Only the few sessions near a boundary share a window partition spanning the zone's full history.
    """
    gap_expr = f"INTERVAL {gap_minutes} MINUTES"
    monthly_sessions = _merge_intervals_within_partition(
        intervals, month_start("first_pickup"), gap_expr
    )
    # A month's last window can itself extend up to one gap into the next month.
    start_month = month_start(f"first_pickup - 2 * {gap_expr}")
    end_month = month_start(f"last_pickup + {gap_expr}")
    return _merge_intervals_within_partition(
        monthly_sessions,
        f"if({start_month} = {end_month}, {end_month}, NULL)",
        gap_expr,
    )


def _merge_intervals_within_partition(
    intervals: DataFrame, partition_expr: str, gap_expr: str
) -> DataFrame:
    window_spec = over(["pulocationid", "stretch"], ["first_pickup"])
    is_new_session = f"first_pickup > lag(last_pickup) {window_spec} + {gap_expr}"
    session_aggregates = named(
        first_pickup="min(first_pickup)",
        last_pickup="max(last_pickup)",
        trip_count="sum(trip_count)",
        fare_sum="sum(fare_sum)",
    )
    return (
        intervals.selectExpr("*", f"{partition_expr} AS stretch")
        .selectExpr("*", f"{is_new_session} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) {window_spec} AS spell_no")
        .groupBy("pulocationid", "stretch", "spell_no")
        .agg(*session_aggregates)
        .drop("stretch", "spell_no")
    )
