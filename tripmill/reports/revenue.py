"""Revenue reports by distance band, day and route."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.functions.clock import to_date, month_start
from tripmill.functions.expressions import case, named, over, with_columns
from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.rules import all_not_null
from tripmill.schema import PICKUP, ROUTE


def revenue_by_distance_band(
    trips: DataFrame, upper_bounds: Sequence[int] = (1, 2, 5, 10, 20, 100)
) -> DataFrame:
    """Compute fare per mile by distance band and passenger count. Upper bounds are inclusive."""
    band = case((f"trip_distance <= {bound}", bound) for bound in sorted(upper_bounds))
    group_cols = ("band_max_miles", "passenger_count")
    return exact_quantiles(
        with_columns(trips, {"band_max_miles": band}),
        group_cols,
        "fare_per_mile",
        {"median_fare_per_mile": 0.5},
        totals={"fare_sum": "sum(fare_amount)", "distance_sum": "sum(trip_distance)"},
    ).selectExpr(
        *group_cols,
        "value_count AS trip_count",
        "fare_sum / value_count AS mean_fare",
        "fare_sum / distance_sum AS pooled_fare_per_mile",
        "median_fare_per_mile",
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Sum daily fares per pickup zone, with a 7-day moving average, month-to-date total and week-over-week ratio."""
    zone_col = "pulocationid"
    order_by = ["unix_date(pickup_date)"]
    rolling_window = over(
        [zone_col], order_by, "RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    )
    week_ago_window = over(
        [zone_col], order_by, "RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    )
    daily_totals = trips.groupBy(zone_col, *named(pickup_date=to_date(PICKUP))).agg(
        *named(trip_count="count(*)", fare_sum="sum(fare_amount)")
    )
    return daily_totals.selectExpr(
        "*",
        f"sum(fare_sum) {rolling_window} / 7 AS fare_7day_mean",
        f"sum(fare_sum) {over([zone_col, month_start('pickup_date')], order_by)} AS fare_month_to_date",
        f"try_divide(fare_sum, sum(fare_sum) {week_ago_window}) AS week_ratio",
    )


def top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top routes by trip count per pickup district. Unmatched zones are grouped under a null district."""
    metrics = {
        "trip_count": "count(*)",
        "mean_fare": "avg(fare_amount)",
        "mean_minutes": "avg(trip_duration_minutes)",
    }
    pickup_zones = zones.selectExpr(
        "location_id AS pulocationid", "district", "zone_name AS pickup_zone"
    )
    dropoff_zones = zones.selectExpr(
        "location_id AS dolocationid", "zone_name AS dropoff_zone"
    )
    return (
        trips.filter(all_not_null(ROUTE))
        .groupBy(*ROUTE)
        .agg(*named(**metrics))
        .join(pickup_zones, "pulocationid", "left")
        .selectExpr(
            "*",
            f"row_number() {over(['district'], ['trip_count DESC', *ROUTE])} AS place",
        )
        .filter(f"place <= {top_n}")
        .join(dropoff_zones, "dolocationid", "left")
        .selectExpr(
            "district", "place", *ROUTE, "pickup_zone", "dropoff_zone", *metrics
        )
    )
