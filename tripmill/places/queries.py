"""Standalone geospatial queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.places import hotspots, network, waiting_points, zones
from tripmill.schema import PICKUP_POINT, ROUTE
from tripmill.sources.tables import (
    read_table,
    read_valid_gps_trips,
    read_valid_trips,
    spread,
)


def assign_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pickup and drop-off zones to every row of the GPS feed."""
    trips = read_table(spark, data_dir, "gps_trips")
    zone_polygons = read_table(spark, data_dir, "taxi_zones")
    return zones.assign_zones(spread(trips, "trip_seq"), zone_polygons).select(
        "trip_seq", *ROUTE
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arbitrarily shaped connected areas of high pickup density."""
    return hotspots.find_hotspots(read_valid_gps_trips(spark, data_dir, PICKUP_POINT))


def cluster_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups with k-means and return the 20 centroids as waiting points."""
    return waiting_points.cluster_waiting_points(
        read_valid_gps_trips(spark, data_dir, PICKUP_POINT)
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the trip flow graph."""
    return network.flow_rank(read_valid_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times between zones, including pairs with no direct trips."""
    return network.travel_times(read_valid_trips(spark, data_dir))
