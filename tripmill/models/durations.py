"""Predict trip duration from features available at pickup."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tripmill.functions.clock import timestamp_literal
from tripmill.functions.expressions import double, named, with_columns
from tripmill.models.linear import LOG_MILES, MAX_MINUTES, fit_linear
from tripmill.operators.joins import join_lookup
from tripmill.schema import PICKUP
from tripmill.storage.report import Report
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_FEATURE_EXPRESSIONS = {
    "log_miles": LOG_MILES,
    "day_hour": "24 * int(is_weekend) + pickup_hour",
}
_FEATURE_TERMS = (
    "log_miles",
    *(
        f"greatest(log_miles - {double(math.log(miles))}, 0)"
        for miles in (0.25, 0.5, 1, 2, 4, 8, 16, 32)
    ),
    *(f"day_hour = {day_hour}" for day_hour in range(48)),
)
# Shrink each zone effect towards 0 by adding this many pseudo-observations with zero residual.
_ZONE_PRIOR_TRIPS = 25


@dataclass(frozen=True)
class DurationModel:
    """Piecewise linear regression of log minutes on log miles, with hour and pickup zone effects."""

    log_minutes: str
    zone_effects: MaterializedDataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel | None":
        """Fit the model on valid trips, or return ``None`` if there are none."""
        zone_bins = checkpoint(
            with_columns(trips, _FEATURE_EXPRESSIONS)
            .groupBy("day_hour", "pulocationid", *named(band="floor(log_miles * 8)"))
            .agg(
                *named(
                    trips="count(*)",
                    log_miles="avg(log_miles)",
                    label="avg(ln(trip_duration_minutes))",
                )
            )
        )
        if not zone_bins.row_count:
            return None
        weighted_means = {
            name: f"sum(trips * {name}) / sum(trips)" for name in ("log_miles", "label")
        }
        citywide_bins = zone_bins.frame.groupBy("day_hour", "band").agg(
            *named(trips="sum(trips)", **weighted_means)
        )
        log_minutes = fit_linear(
            LinearRegression(solver="normal", regParam=1e-4),
            citywide_bins,
            _FEATURE_TERMS,
        )
        effect_expr = (
            f"sum(trips * (label - {log_minutes})) / (sum(trips) + {_ZONE_PRIOR_TRIPS})"
        )
        return cls(
            log_minutes,
            checkpoint(
                zone_bins.frame.groupBy("pulocationid").agg(
                    *named(zone_effect=effect_expr)
                )
            ),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Zones not seen in training get a zone effect of 0."""
        minutes_expr = f"least(greatest(exp({self.log_minutes} + coalesce(zone_effect, 0)), 1), {MAX_MINUTES})"
        enriched = join_lookup(
            with_columns(trips, _FEATURE_EXPRESSIONS),
            self.zone_effects,
            ["pulocationid"],
            "left",
        )
        return with_columns(enriched, {"predicted_minutes": minutes_expr}).drop(
            *_FEATURE_EXPRESSIONS, "zone_effect"
        )


def predict_trip_durations(
    trips: DataFrame, cutoff: datetime, report: Report
) -> DataFrame:
    """Train on trips before ``cutoff`` and store predictions for the remaining trips.

    The report compares the mean absolute error against a baseline that always predicts the training median.
    """
    eligible_trips = trips.filter(f"trip_duration_minutes <= {MAX_MINUTES}")
    train_trips, test_trips = (
        eligible_trips.filter(f"{PICKUP} {op} {timestamp_literal(cutoff)}")
        for op in ("<", ">=")
    )
    actual_cols = ("trip_seq", "trip_duration_minutes AS actual_minutes")
    model = DurationModel.fit(train_trips)
    if model is None:
        return test_trips.selectExpr(
            *actual_cols, "double(NULL) AS predicted_minutes"
        ).limit(0)
    predictions = report.watch(
        "mean_absolute_error",
        model.predict(test_trips).selectExpr(*actual_cols, "predicted_minutes"),
        model="avg(abs(actual_minutes - predicted_minutes))",
        baseline=f"avg(abs(actual_minutes - {double(_median_minutes(train_trips))}))",
    )
    return report.store("predictions", predictions).frame


def _median_minutes(trips: DataFrame) -> float:
    """Return the median duration in minutes, rounding to seconds first to cap the distinct values at 10,800."""
    histogram = trips.groupBy(
        *named(seconds="rint(trip_duration_minutes * 60)")
    ).count()
    return histogram.selectExpr("percentile(seconds, 0.5, count) / 60").first()[0]
