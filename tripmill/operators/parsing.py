"""Cast trip fields to their schema types, from either string or already typed source columns."""

import functools
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tripmill.errors import require_choice
from tripmill.functions import values
from tripmill.functions.expressions import (
    literal,
    named,
    quoted,
    with_columns,
    with_columns_once,
)
from tripmill.functions.values import TIMESTAMP_FORMATS
from tripmill.schema import FIELD_TYPES, TIMES


def cast_fields(
    df: DataFrame,
    fields: Iterable[str] = FIELD_TYPES,
    forms: Sequence[str] = TIMESTAMP_FORMATS,
) -> DataFrame:
    """Cast the ``fields`` present in ``df``. Malformed values become null; other columns pass through."""
    return _cast_columns(df, {name: FIELD_TYPES[name] for name in fields}, forms)


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to double. Malformed values become null."""
    return _cast_columns(df, dict.fromkeys(columns, "double"))


def parse_timestamps(
    df: DataFrame,
    columns: Sequence[str] = TIMES,
    forms: Sequence[str] = TIMESTAMP_FORMATS,
    on_junk: str = "null",
) -> DataFrame:
    """Parse string columns as ``timestamp_ntz``, using whichever format in ``forms`` matches each value.

    Pass a single format to enforce it for all values. With ``on_junk="fail"`` parsing is strict: a value
    that is present but malformed fails the action that evaluates it.
    """
    require_choice("on_junk", on_junk, ("null", "fail"))
    if on_junk == "null":
        return _cast_columns(df, dict.fromkeys(columns, "timestamp_ntz"), forms)
    strict_exprs = {}
    for name in columns:
        raw_expr = quoted(name)
        fallback_expr = f"if({values.is_missing(raw_expr)}, NULL, {parse_error_expr(name, raw_expr)})"
        strict_exprs[name] = (
            f"coalesce({values.wall_clock(raw_expr, forms)}, {fallback_expr})"
        )
    return with_columns_once(df, strict_exprs)


def parse_with_inferred_formats(
    df: DataFrame, order_by: Sequence[str], forms: Sequence[str] = TIMESTAMP_FORMATS
) -> tuple[DataFrame, dict[str, str | None]]:
    """Parse each string timestamp column with an inferred format, and return the result and those formats.

    The format is inferred from the first non-missing value by ``order_by``. If that value is malformed,
    the format is ``mixed`` and all ``forms`` are accepted. They are also all accepted if the inferred
    format is not in ``forms``. The format of a column with no values is ``None``.
    """
    string_cols = [
        name for name, data_type in df.dtypes if name in TIMES and data_type == "string"
    ]
    if not string_cols:
        return df, {}
    sort_key = f"struct({', '.join(map(quoted, order_by))})"
    first_values = {
        name: f"min_by({name}, {sort_key}) FILTER (WHERE NOT {values.is_missing(name)})"
        for name in string_cols
    }
    format_exprs = {name: values.infer_column_format(name) for name in string_cols}
    inferred_formats = (
        df.agg(*named(**first_values)).select(*named(**format_exprs)).first().asDict()
    )
    for name, fmt in inferred_formats.items():
        df = parse_timestamps(df, [name], [fmt] if fmt in forms else forms)
    return df, inferred_formats


def cast_and_count_malformed(
    raw_df: DataFrame, fields: Sequence[str] = tuple(FIELD_TYPES)
) -> DataFrame:
    """Cast string ``fields`` and add ``junk_fields``, the number of malformed values in each row."""
    present_count = " + ".join(f"int(NOT {values.is_missing(name)})" for name in fields)
    parsed_count = " + ".join(f"int({name} IS NOT NULL)" for name in fields)
    typed_df = cast_fields(with_columns(raw_df, {"junk_fields": present_count}), fields)
    return with_columns(typed_df, {"junk_fields": f"junk_fields - ({parsed_count})"})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns. Apply after filters to preserve predicate pushdown."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return with_columns(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in double_cols}
    )


def parse_error_expr(name: str, raw_expr: str) -> str:
    """Return a SQL expression that fails the job with an error containing the malformed value."""
    return f"raise_error({literal(f'unreadable {name}: ')} || {raw_expr})"


def _cast_columns(
    df: DataFrame,
    target_types: dict[str, str],
    forms: Sequence[str] = TIMESTAMP_FORMATS,
) -> DataFrame:
    """Cast columns, parsing each type in its own step so generated methods stay small enough for the JVM to compile."""
    parse_exprs_by_type = defaultdict(dict)
    cast_exprs = {}
    for name, data_type in df.dtypes:
        if name in target_types and data_type == "string":
            parse_exprs_by_type[target_types[name]][name] = values.typed(
                quoted(name), target_types[name], forms
            )
        elif target_types.get(name) == "int" and data_type.startswith(
            ("double", "float", "decimal")
        ):
            cast_exprs[name] = (
                f"if({quoted(name)} % 1 = 0, try_cast({quoted(name)} AS INT), NULL)"
            )
        elif name in target_types and data_type != target_types[name]:
            cast_exprs[name] = f"try_cast({quoted(name)} AS {target_types[name]})"
    return functools.reduce(
        with_columns_once, parse_exprs_by_type.values(), with_columns(df, cast_exprs)
    )
