"""Readers for CSV files delivered by fleets, held as a DataFrame of ``file_id``, ``file_name`` and ``body``.

Schemas vary between files, so columns are resolved by name from each file's header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions import values
from tripmill.functions.expressions import let, with_columns
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import with_row_number
from tripmill.operators.parsing import cast_fields
from tripmill.operators.rules import DEFAULT_LIMITS, Limits
from tripmill.schema import COORDINATES, DROPOFF, PICKUP, TIMES, TRIP_FIELDS
from tripmill.sources.csv_documents import (
    HAS_EXTRA_FIELDS,
    missing_columns,
    first_value,
    has_columns,
    split_records,
    with_header,
)
from tripmill.storage.report import Report
from tripmill.storage.workspace import checkpoint

RECORD_KEY = ("file_id", "record_no")
DELIVERED_COLUMNS = (*TRIP_FIELDS, *COORDINATES, "remark")
FORMAT_COLUMNS = {PICKUP: "pickup_form", DROPOFF: "dropoff_form"}


def read_delivery_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory recursively into one row per file, assigning a 1-based ``file_id`` in path order."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    paths = checkpoint(files.select("path"))
    file_ids = checkpoint(with_row_number(paths, [], ["path"], "file_id"))
    return join_lookup(files, file_ids, ["path"], may_be_hot=False).selectExpr(
        "file_id", "path AS file_name", "make_valid_utf8(string(content)) AS body"
    )


def read_text_records(
    files: DataFrame,
    columns: Sequence[str] = DELIVERED_COLUMNS,
    report: Report | None = None,
) -> DataFrame:
    """Read data records as strings, with a file-level ``has_coordinates`` flag.

    Records with extra fields are skipped, leaving gaps in ``record_no``. Missing fields and columns are null.
    """
    with_headers = with_columns(
        with_header(files), {"has_coordinates": has_columns(COORDINATES)}
    )
    records = split_records(
        with_headers, "file_id", columns, ["has_coordinates"]
    ).filter("record_no > 0")
    if report:
        records = report.watch(
            "reading",
            records,
            records="count(*)",
            skipped=f"count_if({HAS_EXTRA_FIELDS})",
        )
    return records.filter(f"NOT ({HAS_EXTRA_FIELDS})").select(
        *RECORD_KEY, "has_coordinates", *columns
    )


def read_deliveries(files: DataFrame, report: Report | None = None) -> DataFrame:
    """Parse all files into one typed trip DataFrame. Missing or malformed values and empty remarks become null."""
    typed = cast_fields(read_text_records(files, report=report).drop("has_coordinates"))
    return with_columns(typed, {"remark": "nullif(remark, '')"})


def read_required_columns(
    files: DataFrame, columns: Sequence[str], report: Report
) -> DataFrame:
    """Read only ``columns`` from each record as strings, ignoring extra fields.

    Files missing any required column are rejected entirely and reported.
    """
    with_headers = with_header(files)
    rejected = with_headers.filter(f"NOT {has_columns(columns)}")
    report.itemize(
        "refused_files",
        rejected.selectExpr(
            "file_id", "file_name", f"{missing_columns(columns)} AS absent"
        ),
    )
    records = split_records(
        with_headers.filter(has_columns(columns)), "file_id", columns
    )
    return records.filter("record_no > 0").select(*RECORD_KEY, *columns)


def filter_box_where_present(
    records: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Filter typed records to those with pickup and drop-off inside the bounding box.

    The filter only applies to records whose file has all four coordinate columns.
    """
    return records.filter(limits.in_box_where_present())


def files_without_coordinates(files: DataFrame) -> DataFrame:
    """Return files that have a header but lack coordinate columns required by the bounding box filter."""
    incomplete = with_header(files).filter(
        f"header IS NOT NULL AND NOT {has_columns(COORDINATES)}"
    )
    return incomplete.selectExpr(
        "file_id", "file_name", f"{missing_columns(COORDINATES)} AS absent"
    )


def uniform_times(files: DataFrame) -> DataFrame:
    """Parse each file's timestamp columns using the format inferred from their first non-missing value.

    ``departs`` flags records with a value that is present but does not parse in that format.
    If the first value is malformed, the format is ``mixed`` and all supported formats are accepted.
    """
    format_exprs = {
        FORMAT_COLUMNS[time_col]: let(
            "first", first_value(column_index), values.infer_column_format("first")
        )
        for column_index, time_col in enumerate(TIMES)
    }
    records = split_records(
        with_header(files), "file_id", TIMES, summaries=format_exprs
    )
    matching_values = {
        time_col: f"if({format_col} IN ('mixed', {values.detect_timestamp_format(time_col)}), {time_col}, NULL)"
        for time_col, format_col in FORMAT_COLUMNS.items()
    }
    has_mismatch = " OR ".join(
        f"({time_col}_given AND {time_col} IS NULL)" for time_col in TIMES
    )
    presence_flags = {
        f"{time_col}_given": f"NOT {values.is_missing(time_col)}" for time_col in TIMES
    }
    checked = with_columns(
        records.filter(f"record_no > 0 AND NOT ({HAS_EXTRA_FIELDS})"),
        presence_flags | matching_values,
    )
    return cast_fields(checked).selectExpr(
        *RECORD_KEY, *FORMAT_COLUMNS.values(), *TIMES, f"{has_mismatch} AS departs"
    )
