"""Test report edge cases on small synthetic inputs against hand-computed expected values."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    MONDAY,
    assert_same_rows,
    make_raw_trip,
    make_trip,
    write_tables,
)
from tripmill.catalog import get_all_queries
from tripmill.schema import PICKUP

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    ).collect()


def make_square(south, west, side):
    vertices = [
        (south, west),
        (south + side, west),
        (south + side, west + side),
        (south, west + side),
    ]
    return [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in vertices
    ]


def test_demand_treats_null_passengers_as_zero_and_uses_unweighted_mean_speed(run):
    trips = [
        make_trip(1, passenger_count=3),
        make_trip(2, minutes=10, passenger_count=None),
    ]
    trips += [
        make_trip(3, MONDAY - DAY, passenger_count=None),
        make_trip(4, fare_amount=0.0),
    ]
    assert_same_rows(
        run("demand_by_time_slot", trips=trips),
        [
            (8, 0, False, 2, 2 / 3, 3, 40, 5, 20, 20),
            (8, 6, True, 1, 1 / 3, 0, 20, 5, 30, 10),
        ],
    )


def test_tip_rate_excludes_fares_with_invalid_tips(run):
    trips = [
        make_trip(1, tip_amount=4.0),
        make_trip(2, tip_amount=0.0),
        make_trip(3, tip_amount=math.nan),
    ]
    trips += [make_trip(4, payment_type=None, fare_amount=40.0, tip_amount=-1.0)]
    assert_same_rows(
        run("payment_mix_by_hour", trips=trips),
        [(False, 8, 1, 3, 0.75, 0.6, 0.1), (False, 8, None, 1, 0.25, 0.4, None)],
    )


def test_cube_distinguishes_null_payment_type_from_subtotal(run):
    rows = run(
        "star_cube", trips=[make_trip(1), make_trip(2, minutes=10, payment_type=None)]
    )
    assert len(rows) == 12
    assert_same_rows(
        [row for row in rows if row.total_level >= 6],
        [
            (6, None, None, 1, 1, 20, 5, 30, 4, 10.0),
            (6, None, None, None, 1, 20, 5, 10, 4, 30.0),
            (7, None, None, None, 2, 40, 10, 40, 4, 15.0),
        ],
    )


def test_distance_band_has_inclusive_upper_bound_and_exact_median(run):
    trips = [
        make_trip(1, trip_distance=1.0),
        make_trip(2, trip_distance=0.25),
        make_trip(3, passenger_count=None),
    ]
    assert_same_rows(
        run("fare_by_distance_band", trips=trips),
        [(1, 1, 2, 20, 32, 50), (5, None, 1, 20, 4, 4)],
    )


def test_revenue_trend_uses_calendar_windows_across_date_gaps(run):
    fares = {date(2019, 1, 26): 7.0, date(2019, 2, 1): 14.0, date(2019, 2, 2): 21.0}
    trips = [
        make_trip(
            day.day,
            datetime.combine(day, MONDAY.time()),
            fare_amount=fare,
            pulocationid=None,
        )
        for day, fare in fares.items()
    ]
    assert_same_rows(
        run("daily_revenue_trend", trips=trips),
        [
            (None, date(2019, 1, 26), 1, 7, 1, 7, None),
            (None, date(2019, 2, 1), 1, 14, 3, 14, None),
            (None, date(2019, 2, 2), 1, 21, 5, 35, 3),
        ],
    )


def test_top_routes_break_ties_by_zone_id_and_group_unknown_zones_under_null_district(
    run,
):
    routes = [(1, dest) for dest in range(1, 13)] + [
        (1, 12),
        (2, 1),
        (99, 1),
        (1, None),
    ]
    trips = [
        make_trip(i, pulocationid=origin, dolocationid=dest)
        for i, (origin, dest) in enumerate(routes)
    ]
    rows = run(
        "top_routes_by_district",
        trips=trips,
        taxi_zones=[(1, "North", "Mill", None), (2, None, "Mill", None)],
    )
    expected_north = [
        ("North", rank, 1, dest, "Mill")
        for rank, dest in enumerate([12, *range(1, 10)], start=1)
    ]
    assert_same_rows(
        [row[:5] for row in rows],
        [*expected_north, (None, 1, 2, 1, "Mill"), (None, 2, 99, 1, None)],
    )


def test_zone_running_balance_resets_at_midnight(run):
    midnight = datetime(2019, 1, 8)
    trips = [
        make_trip(1, dolocationid=None),
        make_trip(2, midnight - 30 * MINUTE, dolocationid=1),
    ]
    assert_same_rows(
        run("zone_hourly_balance", trips=trips),
        [
            (1, MONDAY, 1, 0, -1, -1),
            (1, midnight - HOUR, 1, 0, -1, -2),
            (1, midnight, 0, 1, 1, 1),
        ],
    )


def test_zone_assignment_picks_lowest_id_on_overlap_and_ignores_invalid_polygons(run):
    polygons = {
        1: make_square(0, 0, 9)[:2],
        2: [*make_square(0, 0, 9), {"latitude": 1}],
        3: make_square(1, 1, 2),
        4: make_square(0, 0, 4),
    }
    coord_cols = (
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
    )
    trips = [
        make_trip(1, **dict(zip(coord_cols, (2, 2, 3.5, 2)))),
        make_trip(2, **dict(zip(coord_cols, (5, 5, 2, math.nan)))),
    ]
    zones = [(zone_id, None, None, polygon) for zone_id, polygon in polygons.items()]
    assert_same_rows(
        run("assign_trip_zones", gps_trips=trips, taxi_zones=zones),
        [(1, 3, 4), (2, None, None)],
    )


def test_key_audit_reports_all_four_statuses_with_null_safe_matching(run):
    rows = run(
        "audit_star_keys",
        trips=[
            make_trip(1, payment_type=None),
            make_trip(2),
            make_trip(3, MONDAY + HOUR),
        ],
        known_time_slots=[(0, 8, 0, False), (7, 9, 0, False)],
        known_payment_types=[(0, None), (1, 2)],
    )
    expected_time_rows = [
        ("time", 0, 2, "ok"),
        ("time", 1, 1, "orphan"),
        ("time", 7, 0, "unused"),
    ]
    assert_same_rows(
        rows,
        [
            *expected_time_rows,
            ("payment", 0, 1, "ok"),
            ("payment", 1, 2, "wrong_member"),
        ],
    )


def test_zero_duration_trip_fails_duration_rule_but_not_speed_rule(run):
    trips = [
        make_trip(1, minutes=0),
        make_trip(2, minutes=0.5),
        make_trip(3, minutes=None, fare_amount=math.nan, vendorid=None),
    ]
    assert_same_rows(
        run("rule_overlap", trips=trips),
        [
            (1, False, False, False, True, False, 1, 0.5),
            (1, False, False, False, True, True, 1, 0.5),
            (None, True, False, True, False, False, 1, 1),
        ],
    )


def test_profile_counts_parsed_values_and_measures_raw_lengths(run):
    fares = ["0", "-0", " 2 ", "2.0", "NA", "😀😀😀😀"]
    rows = [make_raw_trip(i, fare_amount=fare) for i, fare in enumerate(fares)]
    rows[0][PICKUP] = "1/7/2019 8:00"
    profile = {row[0]: row[1:] for row in run("profile_raw_columns", raw_trips=rows)}
    assert (profile["fare_amount"], profile[PICKUP]) == (
        (1, 1, 4, 2, 4),
        (0, 0, 6, 1, 19),
    )


def test_late_arrival_hour_and_day_thresholds_are_exclusive(run):
    trips = [
        make_trip(
            lag, received_at=MONDAY + (30 + lag) * MINUTE, store_and_fwd_flag=None
        )
        for lag in (-10, 60, 1440)
    ]
    assert_same_rows(
        run("late_arrival_report", trips=trips),
        [(1, None, 3, 1, 0, 1, 60, 1412.4, 1440)],
    )


def test_schema_inference_skips_records_with_extra_fields_and_requires_one_timestamp_format(
    run,
):
    body = "a,b,c,d,e\n1,1,1/7/2019 8:00,1/7/2019 8:00\n-2,1e3,NA,2019-01-07 08:00:00\nx,x,x,x,x,x"
    assert_same_rows(
        run(
            "infer_export_schemas",
            export_files=[(1, "a.csv", body), (2, "b.csv", None)],
        ),
        [
            (1, 1, "a", "integer", 0),
            (1, 2, "b", "double", 0),
            (1, 3, "c", "timestamp", 1),
            (1, 4, "d", "string", 0),
            (1, 5, "e", "empty", 2),
        ],
    )
