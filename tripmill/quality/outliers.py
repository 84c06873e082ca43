"""Detect valid trips with an outlier fare for their route, or a distance inconsistent with their GPS endpoints."""

from pyspark.sql import DataFrame

from tripmill.functions.expressions import with_columns_once
from tripmill.functions.geometry import great_circle_miles
from tripmill.operators.joins import join_lookup
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.rules import all_not_null
from tripmill.schema import DROPOFF_POINT, PICKUP_POINT, ROUTE
from tripmill.storage.workspace import checkpoint


def route_fare_outliers(
    trips: DataFrame, min_trips: int = 20, iqr_multiplier: float = 3
) -> DataFrame:
    """Return fares over ``iqr_multiplier`` IQRs outside the quartiles, on routes with at least ``min_trips`` trips."""
    fares = trips.filter(all_not_null(ROUTE)).selectExpr(
        "trip_seq", *ROUTE, "fare_amount"
    )
    quartiles = exact_quantiles(fares, ROUTE, "fare_amount", {"q1": 0.25, "q3": 0.75})
    baselines = checkpoint(
        quartiles.filter(f"value_count >= {min_trips}").drop("value_count")
    )
    outlier_side = f"""CASE
        WHEN fare_amount > q3 + {iqr_multiplier} * (q3 - q1) THEN 'high'
        WHEN fare_amount < q1 - {iqr_multiplier} * (q3 - q1) THEN 'low' END"""
    return (
        join_lookup(fares, baselines, ROUTE)
        .selectExpr("*", f"{outlier_side} AS side")
        .filter("side IS NOT NULL")
    )


def distance_against_gps(
    trips: DataFrame,
    min_miles: float = 0.1,
    min_ratio: float = 0.9,
    max_ratio: float = 3,
) -> DataFrame:
    """Return trips whose ratio of metered to great-circle distance is below ``min_ratio`` or above ``max_ratio``.

    Trips with endpoints less than ``min_miles`` apart are skipped because they may be round trips.
    """
    anomaly_type = f"""CASE
        WHEN detour_ratio < {min_ratio} THEN 'too_short'
        WHEN detour_ratio > {max_ratio} THEN 'detour' END"""
    return (
        with_columns_once(
            trips, {"straight_miles": great_circle_miles(PICKUP_POINT, DROPOFF_POINT)}
        )
        .filter(f"straight_miles >= {min_miles}")
        .selectExpr("trip_seq", "trip_distance", "straight_miles")
        .selectExpr("*", "try_divide(trip_distance, straight_miles) AS detour_ratio")
        .selectExpr("*", f"{anomaly_type} AS finding")
        .filter("finding IS NOT NULL")
    )
