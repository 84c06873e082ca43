"""Choose waiting points by clustering pickup locations.

Weighted k-means first runs on pickups aggregated to a fine grid, whose size is bounded by the city's extent.
The centroids are then checked against the individual pickups and refined if needed, usually in one pass.
"""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import array, double, named, with_columns_once
from tripmill.functions.geometry import grid_index
from tripmill.schema import PICKUP_POINT
from tripmill.storage.workspace import checkpoint

Point = tuple[float, float]

_CELLS_PER_DEGREE = 512


def cluster_waiting_points(
    trips: DataFrame, count: int = 20, tolerance: float = 0.001, seed: int = 1
) -> DataFrame:
    """Return ``count`` centroids with their pickup counts, capped at the number of distinct pickup points.

    Distance is Euclidean in degrees. Each cluster is non-empty and its centroid is within ``tolerance`` of its mean.
    """
    points = trips.select(*PICKUP_POINT).toDF("y", "x")
    centroids, num_clusters = _init_centroids(points, count, seed)
    while True:
        centroids = sorted(set(centroids))
        clusters = checkpoint(
            _with_nearest_centroid(points, centroids)
            .groupBy("cluster_id")
            .agg(
                *named(
                    trip_count="count(*)",
                    squared_error="sum(squared)",
                    y="avg(y)",
                    x="avg(x)",
                )
            )
        ).frame
        means = {row.cluster_id: (row.y, row.x) for row in clusters.collect()}
        if len(means) == num_clusters and all(
            math.dist(mean, centroids[i]) <= tolerance for i, mean in means.items()
        ):
            break
        centroids = list(means.values())
        centroids += _find_farthest_points(
            points, centroids, num_clusters - len(centroids)
        )
    latitudes, longitudes = (
        _double_array([double(centroid[axis]) for centroid in centroids])
        for axis in (0, 1)
    )
    return clusters.selectExpr(
        "cluster_id",
        f"{latitudes}[cluster_id] AS latitude",
        f"{longitudes}[cluster_id] AS longitude",
        "trip_count",
        "squared_error",
    )


def _init_centroids(
    points: DataFrame, count: int, seed: int
) -> tuple[list[Point], int]:
    """Return the initial centroids and the cluster count, capped at the number of distinct points."""
    cell_keys = named(
        cell_row=grid_index("y", _CELLS_PER_DEGREE),
        cell_col=grid_index("x", _CELLS_PER_DEGREE),
    )
    cells = checkpoint(
        points.groupBy(*cell_keys).agg(
            *named(pickups="count(*)", mean="array(avg(y), avg(x))")
        )
    )
    if cells.row_count < count:
        centroids = [
            tuple(point) for point in points.distinct().orderBy("y", "x").take(count)
        ]
        return centroids, len(centroids)
    kmeans = KMeans(k=count, seed=seed, weightCol="pickups", maxIter=40, tol=1e-4)
    model = kmeans.fit(
        cells.frame.withColumn("features", array_to_vector(F.col("mean")))
    )
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()], count


def _with_nearest_centroid(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and ``squared`` distance, breaking ties by lowest id."""
    offsets = ((f"(y - {double(y)})", f"(x - {double(x)})") for y, x in centroids)
    squared_distances = _double_array(
        [f"{dy} * {dy} + {dx} * {dx}" for dy, dx in offsets]
    )
    return with_columns_once(points, {"distances": squared_distances}).selectExpr(
        "y",
        "x",
        "array_min(distances) AS squared",
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_id",
    )


def _find_farthest_points(
    points: DataFrame, centroids: Sequence[Point], count: int
) -> list[Point]:
    """Return the ``count`` points farthest from their nearest centroid, to reseed empty clusters."""
    if not count:
        return []
    farthest_points = _with_nearest_centroid(points.distinct(), centroids).orderBy(
        F.desc("squared"), "y", "x"
    )
    return [(row.y, row.x) for row in farthest_points.take(count)]


def _double_array(exprs: Sequence[str]) -> str:
    return f"CAST({array(exprs)} AS ARRAY<DOUBLE>)"
