"""Estimate the fare tariff from trip data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.functions.expressions import named, with_columns
from tripmill.models.linear import MAX_MINUTES

# Miles and minutes are treated as collinear when 1 - r^2 is at or below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariff(
    trips: DataFrame, group_cols: Sequence[str] = ("is_weekend",)
) -> DataFrame:
    """Fit each group's base fare, per-mile rate and per-minute rate by least squares, and report the RMSE.

    The centred moments are computed in one scan and give both slopes in closed form. If miles
    and minutes are collinear there is no unique solution, and the coefficients and RMSE are null.
    """
    moments = named(
        trip_count="count(*)",
        both_vary="min(miles) < max(miles) AND min(minutes) < max(minutes)",
        miles="avg(miles)",
        minutes="avg(minutes)",
        fare="avg(fare)",
        var_miles="var_pop(miles)",
        var_minutes="var_pop(minutes)",
        var_fare="var_pop(fare)",
        miles_minutes="covar_pop(miles, minutes)",
        miles_fare="covar_pop(miles, fare)",
        minutes_fare="covar_pop(minutes, fare)",
    )
    determinant = "(var_miles * var_minutes - miles_minutes * miles_minutes)"
    divisor = f"if(both_vary AND {determinant} > {_COLLINEARITY_TOLERANCE} * var_miles * var_minutes, {determinant}, NULL)"
    slopes = {
        "per_mile": f"(miles_fare * var_minutes - minutes_fare * miles_minutes) / {divisor}",
        "per_minute": f"(minutes_fare * var_miles - miles_fare * miles_minutes) / {divisor}",
    }
    eligible_trips = trips.filter(f"trip_duration_minutes <= {MAX_MINUTES}").selectExpr(
        *group_cols,
        "trip_distance AS miles",
        "trip_duration_minutes AS minutes",
        "fare_amount AS fare",
    )
    return with_columns(
        eligible_trips.groupBy(*group_cols).agg(*moments), slopes
    ).selectExpr(
        *group_cols,
        "trip_count",
        "fare - per_mile * miles - per_minute * minutes AS base_fare",
        *slopes,
        "sqrt(abs(var_fare - per_mile * miles_fare - per_minute * minutes_fare)) AS rmse",
    )
