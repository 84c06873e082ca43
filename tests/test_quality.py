"""Tests for quality checks and reports, using small inputs with hand-computed expected results."""

import random
from datetime import date, datetime, timedelta

import pytest

from tests.support import MONDAY, frame, make_raw_trip, make_trip, collect_sorted_tuples
from tripmill.operators.features import filter_valid_trips
from tripmill.quality import (
    drift,
    outliers,
    repair,
    repeats,
    screening,
    sensitivity,
    speed_limits,
)
from tripmill.reports import fleet

DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def trips(spark):
    return lambda rows: frame(spark, "trips", rows)


def test_repairs_only_unambiguous_errors(spark):
    # The malformed values are synthetic.
    rows = [
        make_raw_trip(1),
        make_raw_trip(2, fare_amount="$12.50"),
        make_raw_trip(3, fare_amount="12,5", trip_distance=" 3 mi"),
        make_raw_trip(4, pickup_latitude="-73.9", pickup_longitude="40.6"),
        make_raw_trip(5, fare_amount="1,250"),
        make_raw_trip(6, fare_amount="$900"),
        make_raw_trip(7, trip_distance="3 km"),
    ]
    repaired_df = repair.repair_trips(frame(spark, "raw_trips", rows))
    assert collect_sorted_tuples(
        repaired_df,
        "trip_seq",
        "repairs",
        "fare_amount",
        "trip_distance",
        "pickup_latitude",
    ) == [
        (2, "fare_amount", 12.5, 5, 40.7),
        (3, "fare_amount,trip_distance", 12.5, 3, 40.7),
        (4, "pickup_point", 20, 5, 40.6),
    ]


def test_each_charge_matches_at_most_one_reversal(trips, any_size):
    fares = {1: -20.0, 2: 20.0, 3: 20.0, 4: -20.0, 5: -20.0}
    rows = [
        make_trip(n, fare_amount=fare, vendorid=None, received_at=MONDAY + n * MINUTE)
        for n, fare in fares.items()
    ]
    rows += [make_trip(6, None), make_trip(7, None, fare_amount=-20.0)]
    assert collect_sorted_tuples(repeats.match_reversals(trips(rows))) == [
        (1, 20, 2, -1),
        (4, 20, 3, 1),
        (5, 20, None, None),
        (7, 20, None, None),
    ]


def test_fare_reconciliation_counts_duplicates_once(trips):
    reversal = {"fare_amount": -20.0, "payment_type": 4}
    rows = [
        make_trip(1),
        make_trip(2),
        make_trip(3, passenger_count=2),
        make_trip(4, **reversal),
        make_trip(5, **reversal),
    ]
    assert collect_sorted_tuples(repeats.reconcile_fares(trips(rows))) == [
        (MONDAY.date(), 3, 60, 20, 20, 1, 20)
    ]


def test_page_overlap_uses_only_previous_page_despite_numbering_gaps(spark):
    rows = [
        (1, 2, "a"),
        (1, 3, None),
        (2, 2, None),
        (2, 3, None),
        (2, 4, "b"),
        (10, 2, "b"),
        (20, 2, "b"),
    ]
    pages_df = frame(spark, "page_no bigint", zip([1, 2, 5, 5, 10, 20]))
    overlaps_df = repeats.page_overlaps(
        frame(spark, "page_no bigint, line_no int, text string", rows), pages_df
    )
    assert collect_sorted_tuples(overlaps_df) == [
        (1, 2, 0),
        (2, 3, 1),
        (10, 1, 0),
        (20, 1, 1),
    ]


def test_alerts_only_when_removal_rate_more_than_doubles_week_over_week(trips):
    removed_by_day = {0: 2, 7: 4, 14: 9, 22: 20}
    rows = [
        make_trip(
            0, fare_amount=0.0 if n < removed else 20.0, received_at=MONDAY + day * DAY
        )
        for day, removed in removed_by_day.items()
        for n in range(20)
    ]
    alerts = collect_sorted_tuples(
        screening.daily_removal_alerts(trips(rows)),
        "received_date",
        "baseline_share",
        "alert",
    )
    assert [row[1:] for row in alerts] == [
        (None, False),
        (0.1, False),
        (0.2, True),
        (None, False),
    ]


def test_sensitivity_thresholds_are_inclusive(trips):
    rows = [
        make_trip(1, minutes=31 / 60, trip_distance=0.1, fare_amount=10.0),
        make_trip(2, minutes=62 / 60, trip_distance=0.1),
    ]
    result_df = sensitivity.threshold_sensitivity(
        trips(rows), [5, 10, 20], [1], [80], [31, 62]
    )
    assert collect_sorted_tuples(
        result_df, "max_fare", "min_seconds", "trip_count", "fare_sum"
    ) == [
        (5, 31, 0, 0),
        (5, 62, 0, 0),
        (10, 31, 1, 10),
        (10, 62, 0, 0),
        (20, 31, 2, 30),
        (20, 62, 1, 20),
    ]


def test_any_deviation_is_an_outlier_on_flat_fare_route(trips):
    rows = [
        make_trip(n, fare_amount={0: 19.5, 1: 20.5}.get(n, 20.0)) for n in range(20)
    ]
    assert collect_sorted_tuples(
        outliers.route_fare_outliers(trips(rows)), "trip_seq", "side"
    ) == [(0, "low"), (1, "high")]
    assert outliers.route_fare_outliers(trips(rows[:19])).isEmpty()


def test_speed_trimming_iterates_and_keeps_boundary_values(trips):
    miles_by_hour = {
        0: [10.0] * 30 + [12.0, 70.0],
        1: [10.0] * 9 + [13.7],
        2: [0.7] * 5,
    }
    rows = [
        make_trip(0, MONDAY.replace(hour=hour), 60, trip_distance=miles)
        for hour, distances in miles_by_hour.items()
        for miles in distances
    ]
    actual = collect_sorted_tuples(
        speed_limits.trim_speed_outliers(filter_valid_trips(trips(rows)))
    )
    assert [(*row[1:5], row[-1]) for row in actual] == [
        (0, 32, 30, 2, 10),
        (1, 10, 10, 0, 13.7),
        (2, 5, 5, 0, 0.7),
    ]


def test_drift_compares_only_consecutive_months(trips, any_size):
    minutes_by_month = {1: [10, 20, 20, 30], 2: [20, 40], 3: [5], 5: [10]}
    rows = [
        make_trip(0, datetime(2019, month, 9), duration)
        for month, durations in minutes_by_month.items()
        for duration in durations
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            drift.monthly_drift(
                filter_valid_trips(trips(rows)), ["trip_duration_minutes"]
            )
        )
    ] == [
        (date(2019, 2, 1), 2, 4, 30, 20, 0.5),
        (date(2019, 3, 1), 1, 2, 5, 30, 1),
    ]


def test_ks_statistic_is_exact_for_tightly_clustered_values(trips, any_size):
    rng = random.Random(5)
    fares = {
        month: [
            20 + rng.random() ** month * rng.choice([1e-3, 1e-8]) for _ in range(300)
        ]
        for month in (1, 2)
    }
    rows = [
        make_trip(0, datetime(2019, month, 9), fare_amount=fare)
        for month in fares
        for fare in fares[month]
    ]
    cdf_gaps = [
        abs(sum(a <= x for a in fares[1]) - sum(b <= x for b in fares[2])) / 300
        for x in fares[1] + fares[2]
    ]
    assert drift.monthly_drift(
        trips(rows), ["fare_amount"]
    ).first().max_gap == pytest.approx(max(cdf_gaps))


def test_peak_concurrency_includes_trips_from_earlier_days_and_end_time_is_exclusive(
    trips,
):
    tuesday = MONDAY + DAY
    rows = [
        make_trip(1, MONDAY, 3000),
        make_trip(2, tuesday),
        make_trip(3, tuesday + 30 * MINUTE),
        make_trip(4, MONDAY + 9 * DAY),
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(fleet.daily_peaks(trips(rows)))
    ] == [
        (1, 1, MONDAY),
        (2, 2, tuesday),
        (1, 1, MONDAY + 9 * DAY),
    ]
