"""Parse a DataFrame of CSV documents, each a ``body`` with its own header, into rows of string fields.

Normal-sized documents are parsed without a shuffle. Only oversized documents are chunked and
repartitioned, so that their fields can be split and cast in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripmill.functions import csv_text, values
from tripmill.functions.expressions import (
    array,
    let,
    literal,
    quoted,
    with_columns,
    with_columns_once,
)

HAS_EXTRA_FIELDS = "field_count > header_fields"

_OVERSIZED_BYTES = 2 << 20
_CHUNK_RECORDS = 2048


def with_header(documents: DataFrame) -> DataFrame:
    """Add ``header`` with each document's column names, or null if it has none. Supports multiline fields."""
    return with_columns(
        documents, {"header": csv_text.parse_header(csv_text.first_record("body"))}
    )


def missing_columns(columns: Sequence[str]) -> str:
    """Build a SQL expression for the ``columns`` missing from ``header``."""
    return f"array_except({array(map(literal, columns))}, coalesce(header, array()))"


def has_columns(columns: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether ``header`` contains all ``columns``."""
    return f"(array_size({missing_columns(columns)}) = 0)"


def split_records(
    documents: DataFrame,
    key: str,
    columns: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    summaries: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode documents with a ``header`` column into one row per record; see ``split_fields`` for the output.

    ``record_no`` is 0 for the header. A document with no header yields one row with a null ``record_no``.
    ``summaries`` are ``first_value``-based expressions, evaluated once per document and added to all its rows.
    """
    records = _explode_documents(
        documents,
        key,
        csv_text.records("body"),
        columns,
        passthrough_cols,
        summaries or {},
    )
    return split_fields(records.withColumnRenamed("piece_no", "record_no"), columns)


def split_lines(documents: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Explode line-delimited documents into one row per line, with ``is_blank`` and ``is_data`` flags.

    ``line_no`` is 1-based and counts all lines. An empty document yields one row with a null ``line_no``.
    """
    with_lines = with_columns(
        documents,
        {"lines": csv_text.lines("body"), "first": csv_text.first_line("body")},
    )
    parsed = with_columns(
        with_lines,
        {
            "header": csv_text.parse_header("first"),
            "header_no": "array_position(lines, first)",
        },
    )
    line_cols = {
        "line_no": "piece_no + 1",
        "is_blank": csv_text.is_blank("text"),
        "is_data": f"piece_no >= header_no AND NOT {csv_text.is_blank('text')}",
    }
    return split_fields(
        with_columns(
            _explode_documents(parsed, key, "lines", columns, ["header_no"], {}),
            line_cols,
        ),
        columns,
    )


def first_value(column_index: int) -> str:
    """Build a SQL expression for a column's first non-missing value, ignoring records with extra fields.

    Records after the first match are not split into fields.
    """
    field = csv_text.unescape_quotes(f"get(fields, positions[{column_index}])")
    value = f"if(array_size(fields) <= header_fields, {values.null_if_missing(field)}, NULL)"
    record_value = let(
        "fields", csv_text.fields(csv_text.strip_carriage_return("record")), value
    )
    records = f"if(positions[{column_index}] >= 0, slice(pieces, 2, array_size(pieces)), array())"
    return f"aggregate({records}, string(NULL), (earlier, record) -> coalesce(earlier, {record_value}))"


def header_layout(columns: Sequence[str]) -> dict[str, str]:
    """Build the header size and column position expressions that ``split_fields`` requires.

    Duplicate column names resolve to their first occurrence.
    """
    positions = array(
        f"int(array_position(header, {literal(name)})) - 1" for name in columns
    )
    return {"header_fields": "coalesce(array_size(header), 0)", "positions": positions}


def split_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each record's ``text``, adding ``fields``, ``field_count`` and the requested ``columns`` as strings.

    A column is null if it is missing from the header or the record has too few fields to include it.
    """
    column_exprs = (
        f"{csv_text.unescape_quotes(f'get(fields, positions[{index}])')} AS {quoted(name)}"
        for index, name in enumerate(columns)
    )
    with_fields = with_columns_once(records, {"fields": csv_text.fields("text")})
    return with_fields.selectExpr(
        "* EXCEPT (text, positions)", "array_size(fields) AS field_count", *column_exprs
    )


def _explode_documents(
    documents: DataFrame,
    key: str,
    split_expr: str,
    columns: Sequence[str],
    passthrough_cols: Sequence[str],
    summaries: Mapping[str, str],
) -> DataFrame:
    layout = header_layout(columns)
    doc_cols = (key, *passthrough_cols, *layout, *summaries)
    split_docs = with_columns(
        with_columns(documents, {**layout, "pieces": split_expr}), summaries
    )
    is_oversized = f"coalesce(octet_length(body), 0) > {_OVERSIZED_BYTES}"
    regular_rows = split_docs.filter(f"NOT {is_oversized}").selectExpr(
        *doc_cols, "posexplode_outer(pieces) AS (piece_no, text)"
    )
    chunk_starts = f"sequence(0, greatest(array_size(pieces) - 1, 0), {_CHUNK_RECORDS})"
    chunks = f"transform({chunk_starts}, start -> slice(pieces, start + 1, {_CHUNK_RECORDS}))"
    repartitioned_rows = (
        split_docs.filter(is_oversized)
        .selectExpr(*doc_cols, f"posexplode({chunks}) AS (chunk_no, chunk)")
        .repartition(key, "chunk_no")
        .selectExpr(*doc_cols, "chunk_no", "posexplode_outer(chunk) AS (place, text)")
        .selectExpr(*doc_cols, f"chunk_no * {_CHUNK_RECORDS} + place", "text")
    )
    return with_columns(
        regular_rows.union(repartitioned_rows),
        {"text": csv_text.strip_carriage_return("text")},
    )
