"""Queries that ingest and validate the feed and the export files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.expressions import with_columns
from tripmill.functions.values import null_if_missing
from tripmill.operators.parsing import (
    coerce_numeric,
    parse_timestamps,
    cast_and_count_malformed,
    cast_fields,
)
from tripmill.operators.rules import cleaning_rules, filter_all_rules
from tripmill.schema import AMOUNTS, COORDINATES, PICKUP, TIMES
from tripmill.sources import deliveries, delivery_checks, feed
from tripmill.sources.feed import RetryPolicy
from tripmill.sources.tables import read_table, table_path
from tripmill.storage.report import Report

_DEFAULT_RETRY_POLICIES = "connection_3,any_3,any_5"
_SAMPLE_ROW_COUNT = 5000


def fetch_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's download outcome under each of three retry policies.

    The session's feed config can override the recorded feed and the default policies.
    """
    report = Report.scratch(spark, "download")
    source, policies = feed.feed_from_session(
        spark, table_path(data_dir, "feed_pages"), _DEFAULT_RETRY_POLICIES
    )
    outcomes = feed.compare_policies(
        feed.read_responses(spark, source, report), policies, report
    )
    report.publish()
    return outcomes


def feed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, long, short and usable lines of each downloaded page."""
    return feed.build_line_report(
        feed.downloaded_pages(_read_feed_pages(spark, data_dir), RetryPolicy())
    )


def first_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 rows of the feed for a trial run."""
    return feed.read_first_feed_rows(
        _read_feed_pages(spark, data_dir), RetryPolicy(), _SAMPLE_ROW_COUNT
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export files into one typed table and report the number of skipped records."""
    report = Report.scratch(spark, "deliveries")
    return report.store(
        "trips", deliveries.read_deliveries(_read_export_files(spark, data_dir), report)
    ).frame


def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's columns and the types inferred from their values."""
    return delivery_checks.infer_schemas(_read_export_files(spark, data_dir))


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a strict load would accept each export file, with the reason for any rejection."""
    return delivery_checks.validate_files(_read_export_files(spark, data_dir))


def parse_times_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each timestamp column of each export file using the format of its first value."""
    return deliveries.uniform_times(_read_export_files(spark, data_dir))


def parse_timestamps_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps of the valid records in accepted files, failing on any malformed value."""
    report = Report.scratch(spark, "strict-times")
    files = delivery_checks.filter_accepted_files(
        _read_export_files(spark, data_dir), report
    )
    report.publish()
    records = coerce_numeric(
        deliveries.read_text_records(files, (*AMOUNTS, *TIMES)), AMOUNTS
    )
    valid_df = filter_all_rules(
        with_columns(records, {PICKUP: null_if_missing(PICKUP)}), cleaning_rules()
    )
    return parse_timestamps(
        valid_df.select(*deliveries.RECORD_KEY, *TIMES), on_junk="fail"
    )


def filter_box_where_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter export records to the city's bounding box, keeping all records from files without coordinates."""
    files = _read_export_files(spark, data_dir)
    report = Report.scratch(spark, "box")
    report.itemize(
        "files_without_coordinates", deliveries.files_without_coordinates(files)
    )
    report.publish()
    records = cast_fields(deliveries.read_text_records(files, COORDINATES))
    return deliveries.filter_box_where_present(records).withColumnRenamed(
        "has_coordinates", "box_applied"
    )


def type_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw trip fields to their types and count the malformed values in each row."""
    return cast_and_count_malformed(
        read_table(spark, data_dir, "raw_trips").drop("remark")
    )


def _read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")
