"""Reference implementations of the queries in plain SQL, for DuckDB.

Each package stores these in its ``sql`` folder. They define a query's expected result without regard
to scale, using views named after the tables, and the tests compare the Spark jobs against them.
``{{name}}`` expands to the contents of that file in parentheses, and ``{{name:x}}`` also substitutes
``x`` for its ``$input``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?::([\w.]+))?\}\}")


def has_plain_sql(name: str) -> bool:
    """Return whether the query has reference SQL, which requires an exact result expressible in SQL."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load a query's reference SQL with all includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively expand the include placeholders in ``sql``."""

    def resolve_include(match: re.Match) -> str:
        included_sql = _SQL_FILES[match[1]].read_text(encoding="utf-8")
        return f"({expand_includes(included_sql.replace('$input', match[2] or ''))})"

    return _INCLUDE_PATTERN.sub(resolve_include, sql)
