"""Assign pickup and drop-off zones to trips with a point-in-polygon spatial join.

Zones are indexed on a grid. Each cell lists its candidate zones, keeping only the edges that overlap
its row and extend to or east of its column. An equi-join matches each point to its cell's single index entry,
so trip rows never fan out, and they are not shuffled when the index is broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmill.functions.expressions import double, named, with_columns
from tripmill.operators.joins import join_lookup
from tripmill.schema import DROPOFF_POINT, PICKUP_POINT
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_CELLS_PER_ZONE = 16


@dataclass(frozen=True)
class _Grid:
    """A uniform grid covering most zones. Out-of-range coordinates map to the border cells."""

    south: float
    north: float
    west: float
    east: float
    lines: int

    @classmethod
    def over(cls, polygons: DataFrame) -> "_Grid":
        """Fit a grid to the zone polygons, using percentile bounds for robustness to outliers."""
        zone_count, *extent = polygons.selectExpr(
            "count(*)",
            *(
                f"coalesce(percentile_approx({bound}, {quantile}), 0)"
                for bound, quantile in (
                    ("south", 0.02),
                    ("north", 0.98),
                    ("west", 0.02),
                    ("east", 0.98),
                )
            ),
        ).first()
        return cls(*extent, lines=math.isqrt(zone_count * _CELLS_PER_ZONE) + 1)

    def row(self, latitude: str) -> str:
        """Return an expression for the grid row index; null if the latitude is missing."""
        return self._line(latitude, self.south, self.north)

    def col(self, longitude: str) -> str:
        """Return an expression for the grid column index; null if the longitude is missing."""
        return self._line(longitude, self.west, self.east)

    def _line(self, coordinate: str, low: float, high: float) -> str:
        return f"width_bucket({coordinate}, {double(low)}, {double(max(high, low + 1e-6))}, {self.lines})"


def assign_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pulocationid`` and ``dolocationid``: the zones containing the pickup and drop-off, or null.

    Containment uses the even-odd rule on planar coordinates. Where zones overlap, the lowest id
    is used. Polygons with fewer than three vertices or with a missing vertex are ignored.
    """
    polygons = _build_polygons(zones)
    grid = _Grid.over(polygons)
    index = _build_spatial_index(polygons, grid)
    for zone_col, point in (
        ("pulocationid", PICKUP_POINT),
        ("dolocationid", DROPOFF_POINT),
    ):
        gridded_df = with_columns(
            trips, {"_row": grid.row(point[0]), "_col": grid.col(point[1])}
        )
        candidates_df = join_lookup(gridded_df, index, ["_row", "_col"], "left")
        trips = with_columns(
            candidates_df, {zone_col: _first_containing_zone(point)}
        ).drop("_row", "_col", "_zones")
    return trips


def _build_polygons(zones: DataFrame) -> DataFrame:
    """Return each valid polygon's bounding box and its edges, oriented south to north."""
    is_finite = "corner -> abs(corner.latitude) + abs(corner.longitude) < double('inf')"
    vertex_pairs = "transform(outline, (corner, i) -> sort_array(array(corner, outline[(i + 1) % size(outline)])))"
    edge_struct = """struct(
        ends[0].latitude AS south,
        ends[1].latitude AS north,
        ends[0].longitude AS longitude,
        try_divide(ends[1].longitude - ends[0].longitude, ends[1].latitude - ends[0].latitude) AS slope,
        array_max(ends.longitude) AS east)"""
    return zones.filter(
        f"array_size(outline) >= 3 AND forall(outline, {is_finite})"
    ).selectExpr(
        "location_id",
        f"transform({vertex_pairs}, ends -> {edge_struct}) AS edges",
        "array_min(outline.latitude) AS south",
        "array_max(outline.latitude) AS north",
        "array_min(outline.longitude) AS west",
        "array_max(outline.longitude) AS east",
    )


def _build_spatial_index(polygons: DataFrame, grid: _Grid) -> MaterializedDataFrame:
    """Build an index with one row per cell. Its reported size includes the edge count to reflect broadcast cost."""
    overlaps_row = (
        f"{grid.row('edge.south')} <= _row AND {grid.row('edge.north')} >= _row"
    )
    is_candidate_edge = f"{overlaps_row} AND {grid.col('edge.east')} >= _col"
    cells = (
        polygons.selectExpr(
            "*", f"explode(sequence({grid.row('south')}, {grid.row('north')})) AS _row"
        )
        .selectExpr(
            "*", f"explode(sequence({grid.col('west')}, {grid.col('east')})) AS _col"
        )
        .selectExpr(
            "_row",
            "_col",
            "location_id",
            f"filter(edges, edge -> {is_candidate_edge}) AS edges",
        )
        .groupBy("_row", "_col")
        .agg(
            *named(
                _zones="collect_list(struct(location_id, edges)) FILTER (WHERE size(edges) > 0)"
            )
        )
    )
    index = checkpoint(cells, edges="coalesce(sum(size(flatten(_zones.edges))), 0)")
    return MaterializedDataFrame(index.frame, index.row_count + index.figures["edges"])


def _first_containing_zone(point: Sequence[str]) -> str:
    """Return an expression for the lowest id among the zones that contain the point.

    Uses ray casting: a point is inside if an eastward ray crosses an odd number of the zone's edges.
    """
    latitude, longitude = point
    ray_crosses_edge = (
        f"{latitude} >= edge.south AND {latitude} < edge.north"
        f" AND {longitude} < edge.longitude + ({latitude} - edge.south) * edge.slope"
    )
    is_inside = f"size(filter(zone.edges, edge -> {ray_crosses_edge})) % 2 = 1"
    return (
        f"array_min(transform(_zones, zone -> if({is_inside}, zone.location_id, NULL)))"
    )
