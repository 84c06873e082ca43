"""Pre-load validation and schema inference for delivered files."""

from pyspark.sql import DataFrame

from tripmill.functions import csv_text, values
from tripmill.functions.expressions import named, with_columns, with_columns_once
from tripmill.operators.joins import join_lookup
from tripmill.operators.parsing import cast_and_count_malformed
from tripmill.operators.rules import DEFAULT_LIMITS, Limits
from tripmill.schema import AMOUNTS, DROPOFF, PICKUP, TIMES, TRIP_FIELDS
from tripmill.sources.csv_documents import (
    HAS_EXTRA_FIELDS,
    has_columns,
    split_records,
    with_header,
)
from tripmill.storage.report import Report

# Each value type is a bit flag (0 for missing), so ``bit_or`` gives a mask of all types in a column.
_INTEGER, _FRACTION, _OTHER = 1, 2, 4
_FORMAT_BITS = {fmt: 8 << index for index, fmt in enumerate(values.TIMESTAMP_FORMATS)}
_SINGLE_FORMAT_MASKS = ", ".join(map(str, _FORMAT_BITS.values()))


def validate_files(
    files: DataFrame, limits: Limits = DEFAULT_LIMITS, min_records: int = 1000
) -> DataFrame:
    """Return one row per file with its record count and first rejection reason, or ``ok``.

    Timestamps are validated only in records that would pass cleaning; each column must use a single format.
    """
    with_headers = with_columns(
        with_header(files), {"complete": has_columns(TRIP_FIELDS)}
    )
    records = split_records(
        with_headers, "file_id", (*AMOUNTS, *TIMES), ["file_name", "complete"]
    )
    typed = cast_and_count_malformed(records, AMOUNTS)
    for name, time_col in (("pickup_kind", PICKUP), ("dropoff_kind", DROPOFF)):
        typed = with_columns_once(typed, {name: _classify_timestamp(time_col)})
    passes_cleaning = (
        f"record_no > 0 AND {limits.fare()} AND {limits.distance()} AND pickup_kind > 0"
    )
    metrics = named(
        records="count_if(record_no > 0)",
        long_records=f"count_if({HAS_EXTRA_FIELDS})",
        junk_amounts="count_if(record_no > 0 AND junk_fields > 0)",
        pickup_kinds=f"bit_or(if({passes_cleaning}, pickup_kind, 0))",
        dropoff_kinds=f"bit_or(if({passes_cleaning}, dropoff_kind, 0))",
    )
    status = f"""CASE
        WHEN header_fields = 0 THEN 'empty'
        WHEN long_records > 0 THEN 'long_record'
        WHEN NOT complete THEN 'missing_column'
        WHEN junk_amounts > 0 THEN 'bad_number'
        WHEN pickup_kinds NOT IN (0, {_SINGLE_FORMAT_MASKS}) OR dropoff_kinds NOT IN (0, {_SINGLE_FORMAT_MASKS}) THEN 'bad_time'
        ELSE 'ok' END"""
    return (
        typed.groupBy("file_id", "file_name", "header_fields", "complete")
        .agg(*metrics)
        .selectExpr(
            "file_id",
            "file_name",
            "records",
            f"records >= {min_records} AS meets_minimum",
            f"{status} AS verdict",
        )
    )


def filter_accepted_files(
    files: DataFrame, report: Report, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the files that pass validation, and report the rest with their rejection reasons."""
    rejected = report.itemize(
        "refused_files", validate_files(files, limits).filter("verdict <> 'ok'")
    )
    return join_lookup(files, rejected, ["file_id"], "anti", may_be_hot=False)


def infer_schemas(files: DataFrame) -> DataFrame:
    """Return one row per file and column with the narrowest compatible type and the missing value count."""
    records = split_records(with_header(files), "file_id", (), ["header"]).filter(
        f"NOT ({HAS_EXTRA_FIELDS})"
    )
    cells = records.selectExpr(
        "file_id",
        "record_no",
        "fields",
        "posexplode(header) AS (position, column_name)",
    ).selectExpr(
        "* EXCEPT (fields)",
        f"{csv_text.unescape_quotes('get(fields, position)')} AS text",
    )
    type_flag = f"""CASE
        WHEN record_no = 0 THEN 0
        WHEN {values.number("text")} IS NULL THEN {_classify_timestamp("text")}
        WHEN {values.is_integer_text("text")} THEN {_INTEGER}
        ELSE {_FRACTION} END"""
    inferred_type = f"""CASE
        WHEN kinds = 0 THEN 'empty'
        WHEN kinds = {_INTEGER} THEN 'integer'
        WHEN kinds <= {_INTEGER | _FRACTION} THEN 'double'
        WHEN kinds IN ({_SINGLE_FORMAT_MASKS}) THEN 'timestamp'
        ELSE 'string' END"""
    return (
        with_columns_once(cells, {"kind": type_flag})
        .groupBy("file_id", "position", "column_name")
        .agg(
            *named(
                kinds="bit_or(kind)",
                missing_values="count_if(record_no > 0 AND kind = 0)",
            )
        )
        .selectExpr(
            "file_id",
            "position + 1 AS column_no",
            "column_name",
            f"{inferred_type} AS inferred_type",
            "missing_values",
        )
    )


def _classify_timestamp(text: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{fmt}' THEN {bit}" for fmt, bit in _FORMAT_BITS.items()
    )
    return f"""CASE
        WHEN {values.is_missing(text)} THEN 0
        WHEN {values.wall_clock(text)} IS NULL THEN {_OTHER}
        ELSE CASE {values.detect_timestamp_format(text)} {when_clauses} END END"""
