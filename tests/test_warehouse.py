"""Tests for versioned publishing, star schema diffs and compaction, including read consistency after a failure."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    MONDAY,
    assert_matches_sql,
    get_file_mtimes,
    frame,
    make_trip,
    collect_sorted_tuples,
    write_tables,
)
from tripmill.definitions import expand_includes
from tripmill.errors import RowCountMismatchError, SettingsError
from tripmill.operators.features import filter_valid_trips
from tripmill.operators.keys import PAYMENT
from tripmill.operators.star import Star, StarLayout, build_star
from tripmill.plans import queries
from tripmill.plans.monthly_trips import MonthlyTrips
from tripmill.plans.versions import VersionedStar
from tripmill.quality.audit import diff_stars
from tripmill.storage.folder import TableFolder
from tripmill.storage.workspace import MaterializedDataFrame

DAY = timedelta(days=1)


@pytest.fixture
def valid(spark):
    return lambda *rows: filter_valid_trips(frame(spark, "trips", rows))


def test_publish_rejects_invalid_version_and_keeps_current_version(valid, folder):
    target = VersionedStar(folder)
    valid_star = build_star(valid(make_trip(1), make_trip(2, payment_type=2)))
    target.publish(valid_star)
    duplicate_id_dim = MaterializedDataFrame(
        valid_star.dimensions[PAYMENT].frame.selectExpr(
            "0L AS payment_id", "payment_type"
        ),
        2,
    )
    published_dirs = set(Path(folder.root).glob("version-*"))

    def append_duplicate_facts(table):
        (staging_dir,) = set(Path(folder.root).glob("version-*")) - published_dirs
        if table == "fact_trips":
            valid_star.facts.write.parquet(str(staging_dir / table), mode="append")

    with pytest.raises(
        RowCountMismatchError,
        match="repeated or missing ids; fact_trips holds 4 rows, not 2; 2 facts",
    ):
        target.publish(
            Star(
                {**valid_star.dimensions, PAYMENT: duplicate_id_dim}, valid_star.facts
            ),
            append_duplicate_facts,
        )
    assert collect_sorted_tuples(
        VersionedStar(folder).current().summary(), "payment_id", "payment_type"
    ) == [(0, 1), (1, 2)]
    with pytest.raises(SettingsError, match="no earlier version"):
        target.roll_back()


def test_star_diff_compares_content_and_ignores_surrogate_keys(valid):
    old_star = build_star(
        valid(
            make_trip(1),
            make_trip(2),
            make_trip(3, payment_type=None, passenger_count=None),
        )
    )
    new_star = build_star(
        valid(make_trip(1, payment_type=None, passenger_count=None), make_trip(2)),
        layout=StarLayout(first_id=1),
    )
    assert collect_sorted_tuples(
        diff_stars(old_star, new_star), "payment_type", "old_facts", "new_facts"
    ) == [(1, 2, 1)]


def test_compaction_rewrites_only_fragmented_months_and_recovers_from_failure(
    valid, folder, stop_before_notes
):
    table = MonthlyTrips(folder)
    table.append(valid(*(make_trip(n, MONDAY + n * DAY) for n in (1, 2, 3, 40))))
    rows = collect_sorted_tuples(table.read())
    original_mtimes = get_file_mtimes(folder.root)
    with stop_before_notes(folder):
        table.compact()
    assert collect_sorted_tuples(table.read()) == rows
    table.compact()
    assert (
        collect_sorted_tuples(table.read()) == rows
        and len(table.read().inputFiles()) == 2
    )
    compacted_mtimes = get_file_mtimes(folder.root)
    assert [file.parts[1] for file in original_mtimes.keys() & compacted_mtimes] == [
        "month_start=2019-02-01"
    ]
    table.compact()
    assert get_file_mtimes(folder.root) == compacted_mtimes


def test_compaction_uses_target_size_and_preserves_files_from_previous_run(
    spark, valid, folder
):
    MonthlyTrips(folder).append(
        valid(*(make_trip(n, MONDAY + n % 4 * DAY) for n in range(40)))
    )
    original_mtimes = get_file_mtimes(folder.root)
    next_run_table = MonthlyTrips(TableFolder(spark, folder.root))
    next_run_table.compact(
        target_bytes=next_run_table.file_totals().first().bytes // 2 + 1
    )
    assert (
        next_run_table.file_totals().first().files == 2
        and next_run_table.read().count() == 40
    )
    assert original_mtimes.items() < get_file_mtimes(folder.root).items()


def test_compaction_report_accounts_for_every_valid_trip(spark, odd_dir, tmp_path):
    report_df = queries.compact_trip_files(spark, odd_dir).filter(
        "files_before = deliveries AND files_after = 1"
    )
    expected_sql = """SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month_start, count(*) AS trip_count,
        sum(fare_amount) AS fare_sum, count(DISTINCT received_at::DATE) AS deliveries
        FROM {{valid:trips}} GROUP BY ALL"""
    assert_matches_sql(
        report_df.drop("files_before", "bytes_before", "files_after"),
        odd_dir,
        expand_includes(expected_sql),
    )
    assert queries.compact_trip_files(spark, write_tables(tmp_path)).collect() == []
