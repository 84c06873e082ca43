"""Small helpers for writing expressions as SQL text."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A string as a literal, whatever characters it holds."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """A float as a literal with exactly its value."""
    return f"double('{float(value)!r}')"


def array(items: Iterable[object]) -> str:
    """An array of expressions or numbers."""
    return f"array({', '.join(map(str, items))})"


def struct(**fields: object) -> str:
    """A struct with one field for each keyword."""
    return f"struct({', '.join(f'{value} AS {quoted(name)}' for name, value in fields.items())})"


def case(branches: Iterable[tuple[str, object]], otherwise: object = "NULL") -> str:
    """The value of the first (condition, value) branch whose condition is true."""
    whens = " ".join(f"WHEN {condition} THEN {value}" for condition, value in branches)
    return f"CASE {whens} ELSE {otherwise} END"


def all_of(conditions: Iterable[str]) -> str:
    """The conjunction of ``conditions``; true if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def named(**expressions: str) -> list[Column]:
    """One column for each keyword, for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def over(keys: Iterable[str], order: Iterable[str] = (), frame: str = "") -> str:
    """An ``OVER`` clause."""
    clauses = (
        ("PARTITION BY", ", ".join(keys)),
        ("ORDER BY", ", ".join(order)),
        ("", frame),
    )
    return "OVER (" + " ".join(f"{word} {text}" for word, text in clauses if text) + ")"


def sum_preceding(amount: str, keys: Iterable[str], order: Iterable[str]) -> str:
    """The sum of ``amount`` over the earlier rows of a group; 0 for its first row."""
    earlier = over(keys, order, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    return f"coalesce(sum({amount}) {earlier}, 0)"


def with_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns."""
    return (
        rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})
        if columns
        else rows
    )


def with_columns_once(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace costly columns so that each is evaluated once per row.

    Catalyst copies a projected expression into every later filter that names it. It does not look
    into a generator, so the values pass through a one-row ``inline``. Filters on the other columns
    still reach the scan.
    """
    present = rows.columns
    others = (quoted(name) for name in present if name not in columns)
    computed = rows.selectExpr(*others, f"inline(array({struct(**columns)}))")
    if columns.keys().isdisjoint(present):
        return computed
    return computed.selectExpr(*map(quoted, dict.fromkeys([*present, *columns])))
