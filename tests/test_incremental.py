"""Tests that incremental loads are idempotent and leave unaffected data untouched."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    MONDAY,
    column,
    get_file_mtimes,
    frame,
    make_trip,
    collect_sorted_tuples,
)
from tripmill.operators.features import filter_valid_trips
from tripmill.operators.star import build_star
from tripmill.plans import daily_facts
from tripmill.plans.corrections import CorrectedTrips
from tripmill.plans.growing_star import IncrementalStar
from tripmill.plans.history import TripHistory
from tripmill.plans.load import STAR_TABLES, loaded_row_counts, replace_star

DAY = timedelta(days=1)


@pytest.fixture
def valid(spark):
    return lambda *rows: filter_valid_trips(frame(spark, "trips", rows))


def make_correction(correction_id, trip_seq, day=0, is_void=False, **overrides):
    return make_trip(
        trip_seq,
        correction_id=correction_id,
        issued_at=MONDAY + day * DAY,
        is_void=is_void,
        **overrides
    )


def test_full_reload_overwrites_previous_load(valid, report):
    replace_star(
        build_star(valid(make_trip(1), make_trip(2, MONDAY + DAY, payment_type=2))),
        report.folder,
        report,
    )
    replace_star(build_star(valid(make_trip(3, payment_type=4))), report.folder, report)
    assert collect_sorted_tuples(report.folder.read("dim_payment")) == [(0, 4)]
    assert dict(loaded_row_counts(report.folder).collect()) == dict.fromkeys(
        STAR_TABLES, 1
    )
    table_mtimes = [
        max(get_file_mtimes(report.folder.path(table)).values())
        for table in STAR_TABLES
    ]
    assert max(table_mtimes) == table_mtimes[-1]
    replace_star(build_star(valid()), report.folder, report)
    assert dict(loaded_row_counts(report.folder).collect()) == dict.fromkeys(
        STAR_TABLES, 0
    )


def test_incremental_star_load_does_not_rewrite_existing_files(valid, folder, any_size):
    star = IncrementalStar(folder)
    assert star.load(valid(make_trip(5, payment_type=2)), 1) == 1
    mtimes_before = get_file_mtimes(folder.root)
    second_batch = valid(
        make_trip(1, payment_type=None),
        make_trip(2, payment_type=2),
        make_trip(3, payment_type=1),
    )
    assert star.load(second_batch, 2) == 3
    mtimes_after = get_file_mtimes(folder.root)
    assert star.load(second_batch, 2) == 0
    assert (
        mtimes_before.items() < mtimes_after.items()
        and get_file_mtimes(folder.root) == mtimes_after
    )
    assert collect_sorted_tuples(
        star.facts(), "trip_seq", "delivery", "payment_id"
    ) == [(1, 2, 1), (2, 2, 0), (3, 2, 2), (5, 1, 0)]
    assert len(get_file_mtimes(folder.path("dim_time"))) == 1


def test_load_interrupted_after_dimensions_can_be_rerun(valid, folder):
    trips = valid(make_trip(1), make_trip(2, payment_type=None))
    IncrementalStar(folder).add_members(trips)
    assert IncrementalStar(folder).load(trips, 1) == 2
    assert collect_sorted_tuples(folder.read("dim_payment")) == [(0, 1), (1, None)]


def test_backfill_writes_only_affected_date_partitions(valid, folder):
    daily_facts.add_trips(folder, valid(make_trip(1), make_trip(2, MONDAY + DAY)), 1)
    mtimes_before = get_file_mtimes(folder.root)
    late_trips = valid(
        make_trip(2, MONDAY + DAY),
        make_trip(3, MONDAY + DAY),
        make_trip(4, MONDAY - 4000 * DAY),
    )
    assert daily_facts.add_trips(folder, late_trips, 2) == 2
    mtimes_after = get_file_mtimes(folder.root)
    assert mtimes_before.items() < mtimes_after.items()
    assert {file.parent.name for file in mtimes_after.keys() - mtimes_before} == {
        "pickup_date=2019-01-08",
        "pickup_date=2008-01-25",
    }
    assert (
        daily_facts.add_trips(folder, late_trips, 3) == 0
        and get_file_mtimes(folder.root) == mtimes_after
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(daily_facts.summarize_partitions(folder, 2))
    ] == [
        (0, 1, 20, "new"),
        (1, 1, 20, "untouched"),
        (1, 2, 40, "updated"),
    ]


CORRECTIONS = [
    make_correction(9, 1, day=1, fare_amount=11.0),
    make_correction(2, 1, day=2, fare_amount=12.0),
    make_correction(3, 1, day=2, fare_amount=13.0, payment_type=None),
    make_correction(4, 2, day=1, is_void=True),
    make_correction(5, 2, day=2, fare_amount=14.0),
    make_correction(6, 3, fare_amount=15.0),
    make_correction(7, 20, day=1, fare_amount=16.0),
    make_correction(8, 20, day=2, minutes=0),
    make_correction(1, 77, fare_amount=17.0),
]


@pytest.mark.parametrize(
    "batches",
    [
        [CORRECTIONS * 2],
        [CORRECTIONS[::2], CORRECTIONS[1::2]],
        [CORRECTIONS[1::2], CORRECTIONS[::2]],
    ],
    ids=["at once", "in two merges", "the other way"],
)
def test_merge_is_order_independent_and_idempotent(spark, folder, batches):
    table = CorrectedTrips(folder)
    trips = [
        make_trip(1),
        make_trip(2),
        make_trip(3, fare_amount=0.0),
        make_trip(10),
        make_trip(20),
    ]
    table.create(frame(spark, "trips", trips))
    mtimes_before = get_file_mtimes(folder.root)
    for batch in batches:
        table.merge(frame(spark, "trip_corrections", batch))
    assert collect_sorted_tuples(
        table.read(), "trip_seq", "fare_amount", "payment_type", "origin"
    ) == [
        (1, 13, None, "updated"),
        (2, 14, 1, "updated"),
        (3, 15, 1, "inserted"),
        (10, 20, 1, "kept"),
        (77, 17, 1, "inserted"),
    ]
    assert (
        mtimes_before and mtimes_before.items() < get_file_mtimes(folder.root).items()
    )
    mtimes_after = get_file_mtimes(folder.root)
    table.merge(frame(spark, "trip_corrections", CORRECTIONS))
    assert get_file_mtimes(folder.root) == mtimes_after


def test_merge_inserts_into_empty_table(spark, folder):
    table = CorrectedTrips(folder)
    table.create(frame(spark, "trips", []))
    table.merge(frame(spark, "trip_corrections", CORRECTIONS))
    assert column(table.read().filter("origin = 'inserted'")) == [1, 2, 3, 77]


def test_merge_does_not_read_stored_trips(spark, folder, as_if_large):
    table = CorrectedTrips(folder)
    table.create(frame(spark, "trips", [make_trip(1), make_trip(10)]))
    original_contents = {
        file: file.read_bytes() for file in Path(folder.root).rglob("part-*")
    }
    # Temporarily corrupt the data files so that the merges fail if they read or shuffle the trips.
    for file in original_contents:
        file.write_bytes(b"unreadable")
    for batch in (CORRECTIONS[::2], CORRECTIONS[1::2]):
        table.merge(frame(spark, "trip_corrections", batch))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert column(table.read()) == [1, 2, 3, 10, 77]


def test_interrupted_merge_or_compaction_loses_no_data(
    spark, folder, stop_before_notes
):
    table = CorrectedTrips(folder)
    corrections = frame(spark, "trip_corrections", CORRECTIONS)
    table.create(frame(spark, "trips", [make_trip(1), make_trip(10), make_trip(20)]))
    with stop_before_notes(folder):
        table.merge(corrections)
    assert column(table.read()) == [1, 10, 20]
    table.merge(corrections)
    merged_rows = collect_sorted_tuples(table.read())
    with stop_before_notes(folder):
        table.compact()
    table.compact()
    table.merge(corrections.filter("correction_id IN (7, 9)"))
    assert collect_sorted_tuples(table.read()) == merged_rows


def test_late_arriving_correction_is_inserted_into_history_in_order(
    spark, folder, any_size
):
    history = TripHistory(folder)
    history.create(frame(spark, "trips", [make_trip(1), make_trip(2, minutes=0)]))
    first_batch = [make_correction(5, 1, day=2), make_correction(6, 3)]
    late_batch = [
        make_correction(4, 1, day=2, is_void=True),
        make_correction(9, 1, day=1, fare_amount=0.0),
    ] * 2
    for batch in (first_batch, first_batch + late_batch):
        history.merge(frame(spark, "trip_corrections", batch))
    assert collect_sorted_tuples(
        history.read(),
        "trip_seq",
        "version_no",
        "correction_id",
        "valid_to",
        "fare_amount",
        "loadable",
    ) == [
        (1, 1, None, MONDAY + DAY, 20, True),
        (1, 2, 9, MONDAY + 2 * DAY, 0, False),
        (1, 3, 4, MONDAY + 2 * DAY, None, False),
        (1, 4, 5, None, 20, True),
        (2, 1, None, None, 20, False),
        (3, 1, 6, None, 20, True),
    ]
    mtimes_after = get_file_mtimes(folder.root)
    history.merge(frame(spark, "trip_corrections", late_batch))
    assert get_file_mtimes(folder.root) == mtimes_after
