"""Ingestion lag metrics for late-arriving trip records."""

from pyspark.sql import DataFrame

from tripmill.functions.clock import minutes_between
from tripmill.functions.expressions import with_columns_once
from tripmill.operators.quantiles import exact_quantiles
from tripmill.schema import DROPOFF


def with_lag(trips: DataFrame) -> DataFrame:
    """Add ``lag_minutes``, the time from drop-off to receipt. Meter clock skew can make it negative."""
    return with_columns_once(
        trips, {"lag_minutes": minutes_between(DROPOFF, "received_at")}
    )


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Return lag percentiles and late-record counts by vendor and store-and-forward flag."""
    lag_stats = exact_quantiles(
        with_lag(trips),
        ["vendorid", "store_and_fwd_flag"],
        "lag_minutes",
        {"p50_minutes": 0.5, "p99_minutes": 0.99, "max_minutes": 1},
        totals={
            "over_hour": "count_if(lag_minutes > 60)",
            "over_day": "count_if(lag_minutes > 1440)",
            "before_dropoff": "count_if(lag_minutes < 0)",
        },
    )
    return lag_stats.withColumnRenamed("value_count", "trip_count")
