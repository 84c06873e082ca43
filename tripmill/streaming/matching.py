"""Streaming jobs that need per-trip state: deduplication and correction matching."""

from pyspark.sql import DataFrame

from tripmill.functions.clock import to_date
from tripmill.functions.expressions import named
from tripmill.operators.parsing import nan_to_null
from tripmill.quality.repeats import content_columns
from tripmill.storage.folder import TableFolder
from tripmill.streaming.runtime import StreamJob
from tripmill.streaming.sinks import BatchPartitionedTable

_MATCH_COLUMNS = (
    "correction_id",
    "trip_seq",
    "issued_at",
    "is_void",
    "old_fare",
    "new_fare",
)
_DAYS_BEFORE, _DAYS_AFTER = 1, 7
_MATCH_WINDOW_CONDITION = f"issued_at - received_at BETWEEN INTERVAL -{_DAYS_BEFORE} DAYS AND INTERVAL {_DAYS_AFTER} DAYS"


def drop_repeats(trips: DataFrame, folder: TableFolder) -> StreamJob:
    """Deduplicate a stream of trips, regardless of how late the duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a trip to one task, whereas partial aggregation
    combines them first. Each micro-batch has a single timestamp that is stable across restarts, so a trip
    is new if its earliest and latest ``seen_at`` are equal.
    """
    dedup_columns = content_columns(trips)
    new_trips = (
        nan_to_null(trips)
        .selectExpr(*dedup_columns, "current_timestamp() AS seen_at")
        .groupBy(*dedup_columns)
        .agg(*named(is_new="min(seen_at) = max(seen_at)"))
        .filter("is_new")
        .drop("is_new")
    )
    table = BatchPartitionedTable(folder, "distinct_trips", new_trips.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch_df)

    writer = new_trips.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob(table.name, folder, writer, table.read, large_state=True)


def match_corrections(
    trips: DataFrame, corrections: DataFrame, folder: TableFolder
) -> StreamJob:
    """Join each correction to its trip if issued between a day before and a week after the trip was received.

    Either side may arrive first, with unbounded delay. A stream-stream join would keep every trip in
    state indefinitely, so each side is stored in a narrow table partitioned by week instead. Each
    micro-batch reads only the days its events can match and emits only new matches.
    """
    fare_expr = "nanvl(fare_amount, NULL)"
    trip_events = trips.selectExpr(
        "trip_seq",
        "received_at",
        f"{fare_expr} AS old_fare",
        *_day_and_week_exprs("received_at"),
    )
    new_fare_expr = f"if(is_void, NULL, {fare_expr}) AS new_fare"
    correction_events = corrections.selectExpr(
        "correction_id",
        "trip_seq",
        "issued_at",
        "is_void",
        new_fare_expr,
        *_day_and_week_exprs("issued_at"),
    )
    events = correction_events.unionByName(trip_events, allowMissingColumns=True)
    seen_trips = BatchPartitionedTable(folder, "seen_trips", trip_events.schema, "week")
    seen_corrections = BatchPartitionedTable(
        folder, "seen_corrections", correction_events.schema, "week"
    )
    matches = BatchPartitionedTable(
        folder, "fare_changes", events.selectExpr(*_MATCH_COLUMNS).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_days = (
            batch_df.selectExpr("correction_id IS NULL AS is_trip", "day")
            .distinct()
            .collect()
        )
        trip_days, correction_days = (
            {day for is_trip, day in event_days if is_trip == flag}
            for flag in (True, False)
        )
        day_offsets = range(-_DAYS_BEFORE, _DAYS_AFTER + 1)
        prior_trips = _filter_by_days(
            seen_trips.before(batch_id),
            {day - offset for day in correction_days for offset in day_offsets},
        )
        prior_corrections = _filter_by_days(
            seen_corrections.before(batch_id),
            {day + offset for day in trip_days for offset in day_offsets},
        )
        dedup_lookup = _filter_by_days(
            seen_corrections.before(batch_id), correction_days
        )
        batch_corrections = (
            batch_df.filter("correction_id IS NOT NULL")
            .select(correction_events.columns)
            .distinct()
        )
        new_corrections = seen_corrections.write(
            batch_id, batch_corrections.join(dedup_lookup, "correction_id", "anti")
        )
        new_trips = seen_trips.write(batch_id, batch_df.filter("correction_id IS NULL"))
        candidate_pairs = new_corrections.join(
            new_trips.union(prior_trips), "trip_seq"
        ).union(prior_corrections.join(new_trips, "trip_seq"))
        matches.write(batch_id, candidate_pairs.filter(_MATCH_WINDOW_CONDITION))

    return StreamJob(
        matches.name, folder, events.writeStream.foreachBatch(write_batch), matches.read
    )


def _day_and_week_exprs(time_column: str) -> tuple[str, str]:
    day_expr = f"unix_date({to_date(time_column)})"
    return f"{day_expr} AS day", f"floor({day_expr} / 7) AS week"


def _filter_by_days(df: DataFrame, days: set[int]) -> DataFrame:
    """Filter to the given days, pruning partitions by week. The date range bounds the size of the IN lists."""
    return df.filter(df.week.isin({day // 7 for day in days}) & df.day.isin(days))
