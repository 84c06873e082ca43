"""Tests that streaming results are independent of row order and batching, and that jobs recover from mid-batch failures."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    MONDAY,
    make_arrow_table,
    assert_matches_sql,
    column,
    make_trip,
    collect_sorted_tuples,
)
from tripmill.definitions import load_plain_sql
from tripmill.operators.keys import DIMENSIONS
from tripmill.sources.tables import SCHEMAS, read_table, table_path
from tripmill.storage.folder import TableFolder
from tripmill.streaming import loads, matching, monitors, queries
from tripmill.streaming.runtime import read_table_stream

RESOLVED_FACTS_SQL = (
    f"SELECT * EXCLUDE (time_id, payment_id) FROM ({load_plain_sql('build_star')})"
)


class LandingZone:
    """A streaming source directory where tests write Parquet files for one table."""

    def __init__(self, spark, root, table):
        self.path = Path(root) / table
        self.path.mkdir()
        self.table = table
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.path))

    def land(self, rows):
        arrow_table = (
            make_arrow_table(self.table, rows) if isinstance(rows, list) else rows
        )
        pq.write_table(
            arrow_table, self.path / f"{len(list(self.path.iterdir()))}.parquet"
        )


class FailAfterWriteFolder(TableFolder):
    """A TableFolder that fails once after writing the ``stop_after`` table, before the micro-batch commits."""

    stop_after = None

    def _write(self, name, *args, **kwargs):
        result = super()._write(name, *args, **kwargs)
        if name.split("/")[0] == self.stop_after:
            self.stop_after = None
            raise InterruptedError
        return result


def split_randomly(data_dir, table):
    rows = pq.read_table(table_path(data_dir, table))
    indices = random.Random(3).sample(range(len(rows)), len(rows))
    return rows.take(indices[::2]), rows.take(indices[1::2])


def assert_ids_are_one_to_one(facts_df):
    for dimension in DIMENSIONS:
        pairs = set(collect_sorted_tuples(facts_df, dimension.id, *dimension.member))
        assert (
            len(pairs)
            == len({pair[0] for pair in pairs} - {None})
            == len({pair[1:] for pair in pairs})
        )


@pytest.mark.parametrize(
    ("build", "tables", "stop_after", "definition"),
    [
        (loads.files_to_stage, ["export_files"], None, "stream_files_to_stage"),
        (loads.star_load, ["trips"], "fact_trips", None),
        (monitors.outcome_counts, ["trips"], "outcomes", "stream_rule_funnel"),
        (monitors.hourly_demand, ["trips"], "hourly_demand", "stream_hourly_demand"),
        (monitors.sliding_speed, ["trips"], "district_speed", "stream_sliding_speed"),
        (monitors.busy_spells, ["trips"], "pickup_periods", "stream_zone_busy_spells"),
        (matching.drop_repeats, ["trips"], "distinct_trips", "stream_drop_repeats"),
        (
            matching.match_corrections,
            ["trips", "trip_corrections"],
            "fare_changes",
            "stream_match_corrections",
        ),
    ],
)
def test_stream_matches_batch_result_despite_out_of_order_rows_and_failure(
    spark, odd_dir, tmp_path, build, tables, stop_after, definition
):
    folder = FailAfterWriteFolder(spark, tmp_path / "out")
    sources = [LandingZone(spark, tmp_path, table) for table in tables]
    zones = (
        [read_table(spark, odd_dir, "taxi_zones")]
        if build is monitors.sliding_speed
        else []
    )

    def run_stream():
        return build(*(source.stream for source in sources), *zones, folder).catch_up()

    for split_index in (0, 1):
        for source in sources:
            source.land(split_randomly(odd_dir, source.table)[split_index])
        if split_index and stop_after:
            folder.stop_after = stop_after
            with pytest.raises(StreamingQueryException):
                run_stream()
        result_df = run_stream()
    if definition:
        assert_matches_sql(result_df, odd_dir, load_plain_sql(definition))
    else:
        assert_matches_sql(
            result_df.drop("time_id", "payment_id"), odd_dir, RESOLVED_FACTS_SQL
        )
        assert_ids_are_one_to_one(result_df)


def test_streaming_star_load_writes_each_valid_trip_exactly_once(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    facts_df = queries.stream_star_load(spark, data_dir)
    assert_matches_sql(
        facts_df.drop("time_id", "payment_id"), data_dir, RESOLVED_FACTS_SQL
    )
    assert_ids_are_one_to_one(facts_df)


def test_multi_file_table_is_streamed_in_place_in_multiple_batches(
    spark, tmp_path, folder
):
    (table_dir := Path(table_path(tmp_path, "trips"))).mkdir()
    for part in range(3):
        pq.write_table(
            make_arrow_table("trips", [make_trip(part, extra=part), make_trip(9)]),
            table_dir / f"{part}.parquet",
        )

    def build_job():
        return matching.drop_repeats(
            read_table_stream(spark, tmp_path, "trips", batch_bytes=1), folder
        )

    build_job().run_one_batch()
    assert column(folder.read("distinct_trips"), "batch_no") == [0, 0]
    build_job().catch_up()
    assert column(folder.read("distinct_trips"), "batch_no") == [0, 0, 1, 2]


def test_old_correction_does_not_scan_intervening_partitions(spark, tmp_path, folder):
    trip_source, correction_source = (
        LandingZone(spark, tmp_path, table) for table in ("trips", "trip_corrections")
    )
    job = matching.match_corrections(
        trip_source.stream, correction_source.stream, folder
    )
    pickup_times = [MONDAY + timedelta(days=50 * n) for n in range(3)]
    trip_source.land(
        [make_trip(n, pickup_time) for n, pickup_time in enumerate(pickup_times)]
    )
    job.catch_up()
    # Corrupt the middle week's file so the test fails if it is read.
    sorted(Path(folder.path("seen_trips")).rglob("part-*"))[1].write_bytes(
        b"unreadable"
    )
    correction_source.land(
        [
            make_trip(n, correction_id=n, issued_at=pickup_times[n], is_void=False)
            for n in (0, 2)
        ]
    )
    assert column(job.catch_up()) == [0, 2]


def test_late_trip_merges_two_session_windows(spark, tmp_path, folder):
    source = LandingZone(spark, tmp_path, "trips")
    minute = timedelta(minutes=1)
    job = monitors.busy_spells(source.stream, folder)
    source.land(
        [
            make_trip(1),
            make_trip(2, MONDAY + 20 * minute),
            make_trip(3, MONDAY + 30.001 * minute),
        ]
    )
    assert column(job.catch_up(), "trip_count") == [1, 1, 1]
    source.land([make_trip(4, MONDAY + 10 * minute)])
    assert collect_sorted_tuples(job.catch_up())[0] == (
        1,
        MONDAY,
        MONDAY + 20 * minute,
        3,
        60,
    )


def test_failure_during_partition_swap_preserves_unchanged_hours(spark, tmp_path):
    source = LandingZone(spark, tmp_path, "trips")
    folder = FailAfterWriteFolder(spark, tmp_path / "out")
    job = monitors.hourly_demand(source.stream, folder)
    source.land([make_trip(1), make_trip(2, pulocationid=2)])
    job.catch_up()
    source.land([make_trip(3)])
    folder.stop_after = "hourly_demand"
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    assert collect_sorted_tuples(job.read(), "pulocationid", "trip_count") == [
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_tuples(job.catch_up(), "pulocationid", "trip_count") == [
        (1, 2),
        (2, 1),
    ]


def test_batch_writes_affected_months_once_and_deletes_only_current_run_files(
    spark, tmp_path, folder
):
    def list_data_files():
        return set(Path(folder.root).rglob("part-*.parquet"))

    source = LandingZone(spark, tmp_path, "trips")
    source.land([make_trip(1), make_trip(2, MONDAY + timedelta(days=40))])
    monitors.hourly_demand(source.stream, folder).catch_up()
    previous_files = list_data_files()
    restarted_job = monitors.hourly_demand(
        source.stream, TableFolder(spark, folder.root)
    )
    for count in (2, 3):
        source.land([make_trip(count + 1)])
        assert column(restarted_job.catch_up(), "trip_count") == [1, count]
        assert previous_files < list_data_files() and len(list_data_files()) == 3


def test_session_window_spans_month_boundary(spark, tmp_path, folder):
    source = LandingZone(spark, tmp_path, "trips")
    month_start = datetime(2019, 1, 1)
    # One seven-minute bucket runs from four minutes before the month boundary to three minutes after it.
    minute_offsets = (-9000, -30, -1, 2, 9, 16, 24, 9000)
    source.land(
        [
            make_trip(n, month_start + timedelta(minutes=offset))
            for n, offset in enumerate(minute_offsets)
        ]
    )
    sessions_df = monitors.busy_spells(source.stream, folder, gap_minutes=7).catch_up()
    assert [
        count
        for _, count in collect_sorted_tuples(sessions_df, "first_pickup", "trip_count")
    ] == [1, 1, 4, 1, 1]


def test_deduplication_normalizes_nan_and_negative_zero(spark, tmp_path, folder):
    source = LandingZone(spark, tmp_path, "trips")
    for tip, extra in ((None, 0.0), (math.nan, -0.0)):
        source.land([make_trip(1, tip_amount=tip, extra=extra)])
        assert collect_sorted_tuples(
            matching.drop_repeats(source.stream, folder).catch_up(),
            "tip_amount",
            "extra",
        ) == [(None, 0)]


def test_active_stream_publishes_counts_after_each_batch(spark, tmp_path, folder):
    source = LandingZone(spark, tmp_path, "trips")
    source.land([make_trip(1), make_trip(2, fare_amount=None)])
    job = monitors.outcome_counts(source.stream, folder)
    query = job.start()
    try:
        query.processAllAvailable()
        assert query.isActive and collect_sorted_tuples(
            job.read(), "outcome", "trip_count"
        ) == [("fare", 1), ("kept", 1)]
    finally:
        query.stop()


def test_stream_leaves_spark_conf_unchanged(spark, tmp_path, folder):
    original_conf = spark.conf.getAll
    assert (
        matching.drop_repeats(LandingZone(spark, tmp_path, "trips").stream, folder)
        .catch_up()
        .isEmpty()
    )
    assert spark.conf.getAll == original_conf
