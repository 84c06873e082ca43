"""Weekly demand, payment and traffic patterns. All window functions run over aggregates, not individual trips."""

from pyspark.sql import DataFrame

from tripmill.functions.expressions import named, over
from tripmill.operators.quantiles import exact_quantiles
from tripmill.schema import TIME_SLOT


def by_time_slot(trips: DataFrame) -> DataFrame:
    """Return trip, passenger and fare totals and mean distance, duration and speed for each hour of the week."""
    aggs = {
        "passengers": "coalesce(sum(passenger_count), 0)",
        "fare_sum": "sum(fare_amount)",
        "mean_distance": "avg(trip_distance)",
        "mean_minutes": "avg(trip_duration_minutes)",
        "mean_mph": "avg(speed_mph)",
    }
    slot_stats = trips.groupBy(*TIME_SLOT).agg(*named(trip_count="count(*)", **aggs))
    return slot_stats.selectExpr(
        *TIME_SLOT,
        "trip_count",
        "trip_count / sum(trip_count) OVER () AS trip_share",
        *aggs,
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Return each payment type's share of hourly trips and fares, and its tip rate where tips are recorded."""
    hour_cols = ("is_weekend", "pickup_hour")
    tip_filter = "FILTER (WHERE tip_amount >= 0 AND NOT isnan(tip_amount))"
    aggs = named(
        trip_count="count(*)",
        fare_sum="sum(fare_amount)",
        tip_rate=f"try_divide(sum(tip_amount) {tip_filter}, sum(fare_amount) {tip_filter})",
    )
    return (
        trips.groupBy(*hour_cols, "payment_type")
        .agg(*aggs)
        .selectExpr(
            *hour_cols,
            "payment_type",
            "trip_count",
            f"trip_count / sum(trip_count) {over(hour_cols)} AS trip_share",
            f"fare_sum / sum(fare_sum) {over(hour_cols)} AS fare_share",
            "tip_rate",
        )
    )


def cube(trips: DataFrame) -> DataFrame:
    """Aggregate the measures by day of week, hour and payment type, including all subtotals.

    ``total_level`` is a bitmask of the rolled-up columns (day = 4, hour = 2, payment type = 1), which
    distinguishes a subtotal from a null payment type. The cube runs on pre-aggregated rows, not the trips.
    """
    group_cols = ("pickup_day_of_week", "pickup_hour", "payment_type")
    aggs = {
        "trip_count": "count(*)",
        "fare_sum": "sum(fare_amount)",
        "distance_sum": "sum(trip_distance)",
        "minutes_sum": "sum(trip_duration_minutes)",
    }
    return (
        trips.groupBy(*group_cols)
        .agg(*named(**aggs))
        .cube(*group_cols)
        .agg(
            *named(
                total_level="int(grouping_id())",
                **{name: f"sum({name})" for name in aggs},
            )
        )
        .selectExpr(
            "total_level",
            *group_cols,
            *aggs,
            "fare_sum / distance_sum AS fare_per_mile",
            "distance_sum / (minutes_sum / 60) AS speed_mph",
        )
    )


def speed_percentiles(trips: DataFrame) -> DataFrame:
    """Return exact speed percentiles for each hour of the week, and its median relative to the overall median."""
    overall_slot = -1
    slots = f"array(24 * pickup_day_of_week + pickup_hour, {overall_slot})"
    speeds = trips.selectExpr("speed_mph", f"explode({slots}) AS slot")
    percentiles = {"p10_mph": 0.1, "p50_mph": 0.5, "p90_mph": 0.9}
    return (
        exact_quantiles(speeds, ["slot"], "speed_mph", percentiles)
        .selectExpr(
            "*", f"max(if(slot = {overall_slot}, p50_mph, NULL)) OVER () AS overall_mph"
        )
        .filter(f"slot <> {overall_slot}")
        .selectExpr(
            "int(slot DIV 24) AS pickup_day_of_week",
            "slot % 24 AS pickup_hour",
            "value_count AS trip_count",
            *percentiles,
            "try_divide(p50_mph, overall_mph) AS relative_speed",
        )
    )
