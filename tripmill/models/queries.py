"""Entry points that run each model on a data directory of trips from January to March 2019."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmill.models import durations, fares, forecast, payments, unusual
from tripmill.sources.tables import read_valid_trips
from tripmill.storage.report import Report

_TRAINING_END = datetime(2019, 3, 1)
_HISTORY_START = date(2019, 1, 1)
_FORECAST_WEEK = date(2019, 3, 25)


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare and the per-mile and per-minute rates for weekdays and weekends."""
    return fares.fit_tariff(read_valid_trips(spark, data_dir))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips before March and return predicted and actual minutes for trips from March onwards."""
    report = Report.scratch(spark, "durations")
    return durations.predict_trip_durations(
        read_valid_trips(spark, data_dir), _TRAINING_END, report
    )


def impute_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict card or cash for trips with no payment type, and for a test set of trips from March onwards."""
    report = Report.scratch(spark, "payments")
    return payments.impute_payment_types(
        read_valid_trips(spark, data_dir), _TRAINING_END, report
    )


def forecast_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups by zone and hour for the last week of March."""
    report = Report.scratch(spark, "forecast")
    return forecast.forecast_week(
        read_valid_trips(spark, data_dir), _HISTORY_START, _FORECAST_WEEK, report
    )


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every valid trip and rank those flagged for review."""
    return unusual.rank_for_review(read_valid_trips(spark, data_dir))
