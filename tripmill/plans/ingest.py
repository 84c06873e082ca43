"""The sources that a job can ingest.

Each source returns raw rows, as strings or typed values, and declares the ``order`` columns that define row order.
When schemas can differ between files, ``has_coordinates`` flags rows whose source file has coordinate columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import require_choice
from tripmill.operators.cleaning import require_columns, select_columns
from tripmill.operators.rules import Limits
from tripmill.schema import COORDINATES, TRIP_FIELDS
from tripmill.sources import csv_files, deliveries, delivery_checks
from tripmill.sources.csv_documents import has_columns
from tripmill.sources.feed import Feed, read_paged_feed
from tripmill.sources.tables import read_with_schema, spread
from tripmill.storage.report import Report


@dataclass(frozen=True)
class TableSource:
    """A Parquet table. If ``columns`` is set, only those and the order columns are read."""

    path: str
    order: Sequence[str] = ("trip_seq",)
    columns: Sequence[str] = ()

    def read(self, spark: SparkSession, limits: Limits, report: Report) -> DataFrame:
        """Read the table, raising an error if a required column is missing."""
        df = require_columns(spark.read.parquet(self.path), self.order)
        if self.columns:
            df = select_columns(df, list(dict.fromkeys([*self.order, *self.columns])))
        needs_parsing = any(
            name in TRIP_FIELDS and data_type == "string"
            for name, data_type in df.dtypes
        )
        return spread(df, *self.order) if needs_parsing else df


@dataclass(frozen=True)
class CsvSource:
    """CSV files of any size with one record per line."""

    path: str
    columns: Sequence[str] = ()
    order: ClassVar[Sequence[str]] = csv_files.LINE_ORDER

    def read(self, spark: SparkSession, limits: Limits, report: Report) -> DataFrame:
        """Read the CSV files, skipping overlong lines."""
        layout_flags = {"has_coordinates": has_columns(COORDINATES)}
        return csv_files.scan_csv_skip_bad_lines(
            spark, self.path, self.columns, layout_flags
        )


@dataclass(frozen=True)
class DeliverySource:
    """Delivered files. ``kept_as`` selects a Parquet ``table`` of deliveries or a ``folder`` of files."""

    path: str
    kept_as: str = "table"
    columns: Sequence[str] = (*TRIP_FIELDS, *COORDINATES)
    order: ClassVar[Sequence[str]] = deliveries.RECORD_KEY

    def __post_init__(self) -> None:
        require_choice("kept_as", self.kept_as, ("table", "folder"))

    def read(self, spark: SparkSession, limits: Limits, report: Report) -> DataFrame:
        """Read records from files that pass validation. Invalid files are rejected entirely and reported."""
        if self.kept_as == "table":
            files = read_with_schema(spark, self.path, "export_files")
        else:
            files = deliveries.read_delivery_folder(spark, self.path)
        accepted_files = delivery_checks.filter_accepted_files(files, report, limits)
        return deliveries.read_text_records(accepted_files, self.columns)


@dataclass(frozen=True)
class FeedSource(Feed):
    """A paginated feed, live or recorded."""

    columns: Sequence[str] = TRIP_FIELDS
    order: ClassVar[Sequence[str]] = ("page_no", "line_no")

    def read(self, spark: SparkSession, limits: Limits, report: Report) -> DataFrame:
        """Read rows from successfully fetched pages and report the failed pages."""
        return read_paged_feed(spark, self, report, self.columns)


Source = TableSource | CsvSource | DeliverySource | FeedSource

SOURCE_KINDS = {
    "table": TableSource,
    "csv": CsvSource,
    "deliveries": DeliverySource,
    "feed": FeedSource,
}
