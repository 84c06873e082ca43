"""Test that sketch-based estimates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest

from tests.support import column, frame, collect_sorted_tuples, write_tables
from tripmill.operators.rules import BOTH_ENDS
from tripmill.reports import estimates, queries
from tripmill.schema import COORDINATES, DERIVED_MEASURES, PICKUP, ROUTE
from tripmill.sources.tables import read_valid_gps_trips, read_valid_trips


@pytest.fixture(params=["usual", "odd", "empty"])
def data_dir(request, data_root, odd_dir, tmp_path):
    return {"usual": str(data_root / "sf0.1"), "odd": odd_dir}.get(
        request.param
    ) or write_tables(tmp_path)


def check_frequent_routes(actual, points):
    exact = Counter(
        tuple(math.floor(degrees * 64) for degrees in point) for point in points
    )
    estimated = {row[:4]: row[4] for row in actual}
    tolerance = 0.0005 * len(points)
    assert len(estimated) == len(actual)
    assert {
        route for route, count in exact.items() if 1000 * count >= len(points)
    } <= set(estimated)
    assert all(
        exact[route] >= tolerance and abs(count - exact[route]) <= tolerance
        for route, count in estimated.items()
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    trips = read_valid_trips(spark, data_dir).select(*DERIVED_MEASURES).toArrow()
    exact = {name: sorted(trips[name].to_pylist()) for name in DERIVED_MEASURES}
    actual = collect_sorted_tuples(queries.approx_feature_quantiles(spark, data_dir))
    assert len(actual) == (15 if len(trips) else 0)
    for feature, pct, count, estimate in actual:
        min_rank = math.floor((pct / 100 - 0.001) * count)
        max_rank = math.ceil((pct / 100 + 0.001) * count) + 1
        assert count == len(trips)
        assert (
            exact[feature][max(min_rank, 1) - 1]
            <= estimate
            <= exact[feature][min(max_rank, count) - 1]
        )


def test_approx_distinct_routes_are_within_five_percent(spark, data_dir):
    routes_by_period = defaultdict(list)
    for pickup, *route in (
        read_valid_trips(spark, data_dir).select(PICKUP, *ROUTE).dropna().collect()
    ):
        for period in (
            ("day", pickup.date()),
            ("month", pickup.date().replace(day=1)),
            ("all", None),
        ):
            routes_by_period[period].append(tuple(route))
    actual = collect_sorted_tuples(queries.approx_distinct_routes(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        period: len(routes) for period, routes in routes_by_period.items()
    }
    for *period, _, estimate in actual:
        exact_count = len(set(routes_by_period[tuple(period)]))
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_approx_frequent_routes_have_no_false_negatives(spark, data_dir):
    points = (
        read_valid_gps_trips(spark, data_dir, *BOTH_ENDS).select(*COORDINATES).collect()
    )
    check_frequent_routes(
        collect_sorted_tuples(queries.approx_frequent_routes(spark, data_dir)), points
    )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    rare_routes = [(n % 300 / 64, n // 300 / 64, 0.0, 0.0) for n in range(90_000)]
    points = (
        rare_routes
        + [(-1.0, 0.0, 0.0, 0.0)] * 9851
        + [(-2.0, 0.0, 0.0, 0.0)] * 100
        + [(-3.0, 0.0, 0.0, 0.0)] * 49
    )
    trips_df = frame(
        spark, ", ".join(f"{name} double" for name in COORDINATES), points
    ).repartition(3)
    result_df = estimates.frequent_routes(trips_df)
    check_frequent_routes(collect_sorted_tuples(result_df), points)
    assert column(result_df, "pickup_row") == [-128, -64]
