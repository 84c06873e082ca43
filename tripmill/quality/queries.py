"""Entry points for running the data quality reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import keys, statistics
from tripmill.operators.features import with_features
from tripmill.operators.rules import BOTH_ENDS, cleaning_rules, motion_rules
from tripmill.quality import (
    audit,
    drift,
    lateness,
    outliers,
    profile,
    repair,
    repeats,
    screening,
    sensitivity,
    speed_limits,
)
from tripmill.schema import DERIVED_MEASURES, PICKUP_POINT
from tripmill.sources import feed
from tripmill.sources.tables import (
    read_existing_dimensions,
    read_table,
    read_valid_gps_trips,
    read_valid_trips,
)
from tripmill.storage.folder import TableFolder


def rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows removed by and remaining after each rule, in the main job's rule order."""
    return screening.download_funnel(read_table(spark, data_dir, "raw_trips"))


def removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the GPS feed rows removed by the clean and transform stages, separately and combined."""
    stages = {
        "clean": cleaning_rules(points=[PICKUP_POINT]),
        "transform": motion_rules(),
    }
    return statistics.removal_summary(
        with_features(read_table(spark, data_dir, "gps_trips")), stages
    )


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum of the valid trips' numeric features."""
    return statistics.feature_ranges(read_valid_trips(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact descriptive statistics for the valid trips' duration, speed, fare per mile and hour."""
    return statistics.describe_features(
        read_valid_trips(spark, data_dir), (*DERIVED_MEASURES, "pickup_hour")
    )


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected and accepted raw rows to separate partitions, and return the rejected rows with reasons."""
    folder = TableFolder.scratch(spark, "quarantine")
    rejected_df, _ = screening.quarantine(
        read_table(spark, data_dir, "raw_trips"), folder
    )
    return rejected_df.selectExpr("trip_seq", "* EXCEPT (trip_seq)")


def repair_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected raw rows that pass validation once unambiguous errors are repaired."""
    return repair.repair_trips(read_table(spark, data_dir, "raw_trips").drop("remark"))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rule violations occur together in each vendor's rows."""
    return screening.rule_overlap(read_table(spark, data_dir, "trips"))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip counts and fare totals retained under 81 combinations of cleaning thresholds."""
    return sensitivity.threshold_sensitivity(read_table(spark, data_dir, "trips"))


def daily_removal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's daily rejection rate, flagged when it exceeds twice the previous seven days' rate."""
    return screening.daily_removal_alerts(read_table(spark, data_dir, "trips"))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, malformed and distinct values in each raw field."""
    return profile.profile_columns(read_table(spark, data_dir, "raw_trips"))


def audit_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a fresh load's surrogate keys against the dimension tables from an earlier load."""
    occurrences = keys.aggregate_member_occurrences(
        read_valid_trips(spark, data_dir), ["trip_seq"]
    )
    time_audit, payment_audit = (
        audit.audit_keys(
            keys.assign_member_ids(
                keys.get_dimension_members(occurrences, dimension), dimension, 0
            ),
            table,
            dimension,
        )
        for dimension, table in read_existing_dimensions(spark, data_dir).items()
    )
    return time_audit.union(payment_audit)


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips in the current feed."""
    return repeats.find_duplicate_trips(read_table(spark, data_dir, "trips"))


def match_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative fare to the charge it reverses, which cleaning alone would retain."""
    return repeats.match_reversals(read_table(spark, data_dir, "trips"))


def reconcile_daily_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's loaded fares to net fares by deducting duplicates and reversals."""
    return repeats.reconcile_fares(read_table(spark, data_dir, "trips"))


def feed_page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each downloaded page that duplicate the previous page and so are loaded twice."""
    responses = read_table(spark, data_dir, "feed_pages")
    return repeats.page_overlaps(
        feed.parse_pages(feed.downloaded_pages(responses, feed.RetryPolicy())),
        responses,
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of each vendor's valid trips, showing how long to wait before finalizing a day."""
    return lateness.late_arrivals(read_valid_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose fare is an outlier for their route."""
    return outliers.route_fare_outliers(read_valid_trips(spark, data_dir))


def distance_against_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose metered distance is inconsistent with the great-circle distance between endpoints."""
    return outliers.distance_against_gps(
        read_valid_gps_trips(spark, data_dir, *BOTH_ENDS)
    )


def trim_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hour's plausible speed range by sigma clipping at three standard deviations."""
    return speed_limits.trim_speed_outliers(read_valid_trips(spark, data_dir))


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in duration, speed and fare per mile."""
    return drift.monthly_drift(read_valid_trips(spark, data_dir))
