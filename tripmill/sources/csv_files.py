"""Readers for CSV files of any size on a file system."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tripmill.errors import SettingsError
from tripmill.functions import csv_text, values
from tripmill.functions.expressions import named, quoted, with_columns
from tripmill.functions.values import TIMESTAMP_FORMATS
from tripmill.operators.cleaning import require_columns, select_columns
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import with_row_number
from tripmill.operators.parsing import parse_timestamps, cast_fields
from tripmill.schema import FIELD_TYPES, TIMES
from tripmill.sources.csv_documents import HAS_EXTRA_FIELDS, header_layout, split_fields
from tripmill.sources.tables import spread
from tripmill.storage.workspace import checkpoint

LINE_ORDER = ("file_no", "split_start", "line_id")

_MAX_COLUMNS = 10_000
_NUMBER_FIELDS = tuple(name for name in FIELD_TYPES if name not in TIMES)


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    multi_line: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files with a common header, casting numeric trip fields and leaving timestamps as strings.

    If ``columns`` is given, only those are read and a missing one raises an error. A header mismatch
    fails the scan. ``multi_line`` allows line breaks in quoted fields, but makes files unsplittable.
    Non-trip columns remain strings unless ``infer_types`` is set, which requires an extra scan.
    """
    reader = spark.read.options(
        header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    inferred_schema = reader.csv(path, inferSchema=infer_types).schema
    schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in FIELD_TYPES else f
            for f in inferred_schema
        ]
    )
    raw = reader.csv(path, schema)
    if columns:
        raw = select_columns(raw, columns)
    timestamp_exprs = {
        name: values.null_if_missing(name) for name in TIMES if name in raw.columns
    }
    return cast_fields(with_columns(raw, timestamp_exprs), _NUMBER_FIELDS)


def scan_csv_timestamps(
    spark: SparkSession,
    path: str,
    time_cols: Sequence[str] = TIMES,
    formats: Sequence[str] = TIMESTAMP_FORMATS,
    **options: bool,
) -> DataFrame:
    """Call ``scan_csv`` with ``options`` and parse ``time_cols`` as timestamps."""
    return parse_timestamps(
        require_columns(scan_csv(spark, path, **options), time_cols), time_cols, formats
    )


def scan_csv_skip_bad_lines(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    header_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read line-delimited CSV as strings, skipping lines with extra fields and null-padding short ones.

    Spark's ``DROPMALFORMED`` would drop the short lines too. Large files are read in parallel
    splits; sort by ``LINE_ORDER`` to restore input order. ``columns`` defaults to the union of all
    headers and is resolved by name per file. ``header_exprs`` adds columns derived from each file's ``header``.
    """
    scan = spark.read.text(path).filter(f"NOT {csv_text.is_blank('value')}")
    first_splits = _numbered_lines(
        scan.filter("_metadata.file_block_start = 0")
    ).groupBy("file")
    headers = checkpoint(first_splits.agg(*named(header_line="min_by(text, line_id)")))
    files = with_row_number(headers, [], ["file"], "file_no").selectExpr(
        "*", f"{csv_text.parse_header('header_line')} AS header"
    )
    columns, header_exprs = columns or _all_columns(files), header_exprs or {}
    layouts = checkpoint(
        with_columns(files, {**header_layout(columns), **header_exprs}).drop("header")
    )
    lines = join_lookup(
        spread(_numbered_lines(scan), "line_id"), layouts, ["file"]
    ).filter("text <> header_line")
    return (
        split_fields(lines.drop("file", "header_line"), columns)
        .filter(f"NOT ({HAS_EXTRA_FIELDS})")
        .selectExpr(
            *LINE_ORDER,
            *(f"nullif({quoted(name)}, '') AS {quoted(name)}" for name in columns),
            *header_exprs,
        )
    )


def _all_columns(files: DataFrame) -> list[str]:
    """Return the distinct column names across all file headers, in order of first appearance."""
    names = files.selectExpr("file_no", "posexplode(header) AS (place, name)").filter(
        "name <> ''"
    )
    first_seen = names.groupBy("name").agg(
        *named(first_seen="min(struct(file_no, place))")
    )
    rows = first_seen.orderBy("first_seen").take(_MAX_COLUMNS + 1)
    if len(rows) > _MAX_COLUMNS:
        raise SettingsError(
            f"the files have over {_MAX_COLUMNS} column names; name the columns to read"
        )
    # Spark column names are case-insensitive. Deduplicate, preferring the trip schema's casing, then the first seen.
    canonical_names = {}
    for name, _ in rows:
        canonical_names[name.lower()] = (
            name if name in FIELD_TYPES else canonical_names.get(name.lower(), name)
        )
    return list(canonical_names.values())


def _numbered_lines(scan: DataFrame) -> DataFrame:
    return scan.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS line_id",
        "value AS text",
    )
