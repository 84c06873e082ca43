"""Detect hotspots as connected areas of high pickup density.

Dense grid cells are first merged into local components within small map tiles. Local components that are
adjacent across tile boundaries form a much smaller graph, whose connected components are the hotspots.
No task needs to hold more than one tile at a time, regardless of the map size or a hotspot's extent.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.functions.expressions import array, named
from tripmill.functions.geometry import grid_index
from tripmill.operators.components import map_nodes_to_components, connected_components
from tripmill.schema import PICKUP_POINT
from tripmill.storage.workspace import checkpoint

# Cells are numbered in row-major order. The offsets give a cell's higher-numbered neighbours.
_ROW_STRIDE = 1 << 32
_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def find_hotspots(
    trips: DataFrame,
    cells_per_degree: int = 2048,
    min_pickups: int = 3,
    tile_width: int = 256,
) -> DataFrame:
    """Return one row per area of dense cells connected by a side or corner, identified by its first cell."""
    latitude, longitude = PICKUP_POINT
    cell_keys = named(
        cell_row=grid_index(latitude, cells_per_degree),
        cell_col=grid_index(longitude, cells_per_degree),
    )
    cell_aggs = named(
        pickups="count(*)", latitudes=f"sum({latitude})", longitudes=f"sum({longitude})"
    )
    dense_cells = (
        trips.groupBy(*cell_keys).agg(*cell_aggs).filter(f"pickups >= {min_pickups}")
    )
    area_aggs = named(
        cell_row="min(cell_row)",
        cell_col="min_by(cell_col, cell_no)",
        cells="count(*)",
        trip_count="sum(pickups)",
        latitude="sum(latitudes) / sum(pickups)",
        longitude="sum(longitudes) / sum(pickups)",
    )
    return (
        _with_areas(dense_cells, tile_width)
        .groupBy("area")
        .agg(*area_aggs)
        .drop("area")
    )


def _with_areas(dense_cells: DataFrame, tile_width: int) -> DataFrame:
    """Add ``cell_no`` and ``area``, the number of a representative cell in the same connected component."""
    indexed_df = dense_cells.selectExpr(
        "*", f"cell_row * {_ROW_STRIDE} + cell_col AS cell_no"
    ).filter("cell_no IS NOT NULL")
    tiled_df = indexed_df.selectExpr(
        "*",
        f"floor(cell_row / {tile_width}) AS y",
        f"floor(cell_col / {tile_width}) AS x",
    )
    labelled_df = tiled_df.groupBy("y", "x").applyInArrow(
        _make_tile_union_find(), f"{tiled_df.schema.toDDL()}, area bigint"
    )
    cells = checkpoint(labelled_df).frame
    tile_bounds = f"(0, {tile_width - 1})"
    border_cells = cells.filter(
        f"pmod(cell_row, {tile_width}) IN {tile_bounds} OR pmod(cell_col, {tile_width}) IN {tile_bounds}"
    )
    neighbours = border_cells.selectExpr(
        "area AS a",
        f"explode({array(f'cell_no + {offset}' for offset in _NEIGHBOUR_OFFSETS)}) AS cell_no",
    )
    edges = neighbours.join(
        border_cells.selectExpr("area AS b", "cell_no"), "cell_no"
    ).filter("a <> b")
    return map_nodes_to_components(
        cells,
        "area",
        connected_components(checkpoint(edges.select("a", "b").distinct())),
    )


def _make_tile_union_find() -> Callable[[pa.Table], pa.Table]:
    """Return a function that runs union-find over one tile's cells.

    Closures are serialized by value, so executors do not need this package installed.
    """

    def label_components(tile: pa.Table) -> pa.Table:
        parent = {cell: cell for cell in tile["cell_no"].to_pylist()}

        def find_root(cell: int) -> int:
            while parent[cell] != cell:
                parent[cell] = parent[parent[cell]]
                cell = parent[cell]
            return cell

        for cell in parent:
            for neighbour in (
                cell + offset
                for offset in _NEIGHBOUR_OFFSETS
                if cell + offset in parent
            ):
                min_root, max_root = sorted((find_root(cell), find_root(neighbour)))
                parent[max_root] = min_root
        return tile.append_column("area", pa.array(map(find_root, parent), pa.int64()))

    return label_components
