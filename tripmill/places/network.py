"""Graph analysis with zones as nodes and trip routes as edges."""

from pyspark.sql import DataFrame

from tripmill.operators.graphs import shortest_paths, pagerank
from tripmill.operators.joins import join_lookup
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.rules import all_not_null
from tripmill.schema import ROUTE
from tripmill.storage.workspace import checkpoint

_EDGE_COLUMNS = ("source", "target", "weight")


def flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count."""
    edges = (
        trips.filter(all_not_null(ROUTE)).groupBy(*ROUTE).count().toDF(*_EDGE_COLUMNS)
    )
    return pagerank(edges, damping).toDF("location_id", "departures", "score")


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest travel times between zones.

    Edges are routes with at least ``min_trips`` trips, weighted by median duration in minutes.
    """
    interzone_trips = trips.filter("pulocationid <> dolocationid")
    medians = exact_quantiles(
        interzone_trips, ROUTE, "trip_duration_minutes", {"minutes": 0.5}
    )
    edges = checkpoint(
        medians.filter(f"value_count >= {min_trips}")
        .select(*ROUTE, "minutes")
        .toDF(*_EDGE_COLUMNS)
    )
    paths = shortest_paths(edges).withColumnRenamed("weight", "shortest_minutes")
    return join_lookup(paths, edges, ["source", "target"], "left").toDF(
        "from_location_id", "to_location_id", "shortest_minutes", "direct_minutes"
    )
