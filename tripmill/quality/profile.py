"""Column profiling for raw, untyped data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.functions import values
from tripmill.functions.expressions import array, literal, named, struct, with_columns
from tripmill.operators.parsing import cast_fields
from tripmill.schema import FIELD_TYPES, TIMES


def profile_columns(
    raw_df: DataFrame, fields: Sequence[str] = tuple(FIELD_TYPES)
) -> DataFrame:
    """Return each field's missing, malformed, parseable and exact distinct counts, and its maximum string length.

    Values are compared after casting, so ``2`` equals ``2.0``, as do two formats of the same timestamp.
    """
    raw_metrics = {f"{name}_is_missing": values.is_missing(name) for name in fields}
    raw_metrics |= {f"{name}_length": f"length({name})" for name in fields}
    cells = array(_cell(position, name) for position, name in enumerate(fields))
    is_parsed = "number IS NOT NULL OR moment IS NOT NULL"
    count_aggs = {
        "missing_values": "sum(missing)",
        "junk_values": f"sum(if({is_parsed}, 0, cells - missing))",
        "readable_values": f"sum(if({is_parsed}, cells, 0))",
        "distinct_values": f"count_if({is_parsed})",
    }
    profiles = (
        cast_fields(with_columns(raw_df, raw_metrics), fields)
        .selectExpr(f"inline({cells})")
        .groupBy("position", "number", "moment")
        .agg(
            *named(
                cells="count(*)", missing="count_if(is_missing)", length="max(length)"
            )
        )
        .groupBy("position")
        .agg(*named(**count_aggs, max_length="max(length)"))
    )
    names_array = array(map(literal, fields))
    names_df = raw_df.sparkSession.sql(
        f"SELECT posexplode({names_array}) AS (position, column_name)"
    )
    return names_df.join(profiles, "position", "left").selectExpr(
        "column_name",
        *(f"coalesce({name}, 0) AS {name}" for name in count_aggs),
        "max_length",
    )


def _cell(position: int, name: str) -> str:
    numeric_expr, timestamp_expr = ("NULL", name) if name in TIMES else (name, "NULL")
    return struct(
        position=position,
        is_missing=f"{name}_is_missing",
        length=f"{name}_length",
        number=f"double({numeric_expr})",
        moment=f"CAST({timestamp_expr} AS TIMESTAMP_NTZ)",
    )
