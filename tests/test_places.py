"""Tests for hotspot detection and waiting point clustering, checked against reference computations."""

import numpy as np
import pytest

from tests.support import frame, collect_sorted_tuples
from tripmill.places import queries
from tripmill.places.hotspots import find_hotspots
from tripmill.places.waiting_points import cluster_waiting_points
from tripmill.schema import PICKUP_POINT
from tripmill.sources.tables import read_valid_gps_trips

POINTS_SCHEMA = "pickup_latitude double, pickup_longitude double"


def check_clusters(clusters_df, points, tolerance):
    """Assert that the clusters match a nearest-centroid assignment and return the total squared error."""
    rows = collect_sorted_tuples(clusters_df)
    centroids = np.array([row[1:3] for row in rows])
    assert [row[0] for row in rows] == list(range(len(rows)))
    assert [row[1:3] for row in rows] == sorted({row[1:3] for row in rows})
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for cluster_id, *centroid, trip_count, squared_error in rows:
        in_cluster = squared_distances.argmin(axis=1) == cluster_id
        assert trip_count == in_cluster.sum() > 0
        assert squared_error == pytest.approx(
            squared_distances[in_cluster, cluster_id].sum()
        )
        assert np.linalg.norm(points[in_cluster].mean(axis=0) - centroid) <= tolerance
    return squared_distances.min(axis=1).sum()


def test_connected_cells_form_one_hotspot_across_tiles(spark, any_size):
    path_cells = [(row, col) for row in range(0, 20, 2) for col in range(-10, 10)]
    path_cells += [(row, -11 if row % 4 == 1 else 10) for row in range(1, 19, 2)]
    pickups = [*path_cells, (22, 0)] * 3 + [(19, 0), (20, 0), (21, 0)] * 2
    points = frame(
        spark, POINTS_SCHEMA, [(row + 0.5, col + 0.5) for row, col in pickups]
    )
    hotspots = find_hotspots(points, cells_per_degree=1, tile_width=3)
    actual = collect_sorted_tuples(
        hotspots, "cell_row", "cell_col", "cells", "trip_count"
    )
    assert actual == [(0, -10, len(path_cells), 3 * len(path_cells)), (22, 0, 1, 3)]


def test_diagonally_adjacent_cells_form_one_hotspot_across_tile_corners(spark):
    cells = [(-1, -1), (0, 0), (3, 8), (4, 7), (7, 0), (9, 0)]
    points = frame(spark, POINTS_SCHEMA, [(row + 0.5, col + 0.5) for row, col in cells])
    hotspots = find_hotspots(points, cells_per_degree=1, min_pickups=1, tile_width=4)
    assert collect_sorted_tuples(hotspots, "cell_row", "cell_col", "cells") == [
        (-1, -1, 2),
        (3, 8, 2),
        (7, 0, 1),
        (9, 0, 1),
    ]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_twenty_clusters_explain_most_pickup_variance(spark, data_root, size):
    data_dir = str(data_root / size)
    points = np.array(
        collect_sorted_tuples(
            read_valid_gps_trips(spark, data_dir, PICKUP_POINT), *PICKUP_POINT
        )
    )
    result = queries.cluster_pickup_points(spark, data_dir)
    assert result.count() == 20
    assert (
        check_clusters(result, points, 0.002)
        <= 0.12 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("points", "centres"),
    [
        ([(40.7, -74.0)] * 7, 1),
        ([(40.7, -74.0)] * 50 + [(40.1, -73.3), (40.7, -73.9)] * 3, 3),
        ([(40.7 + n * 1e-7, -74.0) for n in range(30)] + [(40.9, -73.6)], 5),
        (
            [(40.7, -74.0)] * 900
            + [(40.4 + n / 100, -74.3 + n % 7 / 10) for n in range(60)],
            5,
        ),
    ],
    ids=["one point", "few points", "one crowded cell", "one hot point"],
)
def test_no_cluster_is_empty(spark, points, centres):
    result = cluster_waiting_points(frame(spark, POINTS_SCHEMA, points), count=5)
    assert result.count() == centres
    check_clusters(result, np.array(points), 0.001)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_waiting_points(frame(spark, POINTS_SCHEMA, [])).collect() == []
