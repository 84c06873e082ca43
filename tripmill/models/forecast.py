"""Forecast each zone's hourly pickups for the coming week."""

from datetime import date

from pyspark.sql import DataFrame

from tripmill.functions.clock import to_date
from tripmill.functions.expressions import named, over
from tripmill.operators.joins import join_lookup
from tripmill.schema import PICKUP
from tripmill.storage.report import Report
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_HOURS_PER_WEEK = 168
# Pseudo-count added to both observed and expected trips to shrink each seasonal factor towards 1.
_PRIOR_TRIPS = 5


def forecast_week(
    trips: DataFrame, history_start: date, week_start: date, report: Report
) -> DataFrame:
    """Store forecast and actual pickups for every hour of the week and every zone present in the history.

    A forecast is the zone's mean hourly pickups times the citywide seasonal factor for that hour of the week;
    most zones have too few trips to estimate their own weekly seasonality. The report compares the RMSE
    against a baseline that always predicts the zone's mean.
    """
    history_hours = 24 * (week_start - history_start).days
    counts = checkpoint(_hourly_counts(trips, week_start, history_hours)).frame
    history = counts.filter("hour_no < 0")
    zone_hours = (
        history.groupBy("pulocationid")
        .agg(*named(baseline=f"sum(pickups) / {history_hours}"))
        .selectExpr("*", f"explode(sequence(0L, {_HOURS_PER_WEEK - 1})) AS hour_no")
        .join(counts, ["pulocationid", "hour_no"], "left")
    )
    forecasts = join_lookup(
        zone_hours, _compute_weekly_seasonality(history, history_hours), ["hour_no"]
    ).selectExpr(
        "pulocationid",
        f"TIMESTAMP_NTZ '{week_start}' + make_dt_interval(0, int(hour_no)) AS hour_start",
        "coalesce(pickups, 0) AS actual_trips",
        "baseline * factor AS forecast_trips",
        "baseline",
    )
    observed_forecasts = report.watch(
        "root_mean_squared_error",
        forecasts,
        model="sqrt(avg(pow(actual_trips - forecast_trips, 2)))",
        baseline="sqrt(avg(pow(actual_trips - baseline, 2)))",
    )
    return report.store("forecasts", observed_forecasts.drop("baseline")).frame


def _hourly_counts(trips: DataFrame, week_start: date, history_hours: int) -> DataFrame:
    """Count ``pickups`` by zone and ``hour_no``, the hour offset from ``week_start`` (negative in the history)."""
    return (
        trips.selectExpr(
            "pulocationid",
            f"24 * bigint(datediff({to_date(PICKUP)}, DATE '{week_start}')) + pickup_hour AS hour_no",
        )
        .filter(
            f"pulocationid IS NOT NULL AND hour_no >= -{history_hours} AND hour_no < {_HOURS_PER_WEEK}"
        )
        .groupBy("pulocationid", "hour_no")
        .agg(*named(pickups="count(*)"))
    )


def _compute_weekly_seasonality(
    history: DataFrame, history_hours: int
) -> MaterializedDataFrame:
    """Compute a seasonal factor for each hour of the week: citywide pickups relative to the average hour.

    Uses the median across weeks, so a spike in a single week does not carry into the forecast.
    """
    hour_spine = history.sparkSession.range(
        -max(history_hours, _HOURS_PER_WEEK), 0, 1, 1
    ).selectExpr("id", "0L")
    num_weeks = max(history_hours / _HOURS_PER_WEEK, 1)
    factor_expr = (
        f"(typical + {_PRIOR_TRIPS}) / (avg(typical) {over([])} + {_PRIOR_TRIPS})"
    )
    factors = (
        history.select("hour_no", "pickups")
        .union(hour_spine)
        .groupBy("hour_no")
        .agg(*named(pickups="sum(pickups)"))
        .selectExpr(f"pmod(hour_no, {_HOURS_PER_WEEK}) AS hour_no", "pickups")
        .groupBy("hour_no")
        .agg(*named(typical=f"median(pickups) * {num_weeks}"))
        .selectExpr("hour_no", f"{factor_expr} AS factor")
    )
    return MaterializedDataFrame(factors, _HOURS_PER_WEEK)
