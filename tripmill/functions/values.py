"""Parse numbers and timestamps from strings.

A value is *missing* if it is null, empty or a null marker such as ``NA``; *valid* if it parses in an
accepted format; and *invalid* otherwise. Missing and invalid values parse to null without raising an
error. Spark's casts alone are too permissive (``1d``, ``Infinity``, a date without a time), so each
cast is guarded by a regex.
"""

from collections.abc import Sequence

from tripmill.functions.expressions import case, literal

# Strings that spreadsheets, databases and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER = r"[+-]?+\d++"
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?"

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_SEPARATORS = {"iso_space": " ", "iso_t": "T"}
_ISO_TIME = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_IGNORED_ZONE = r"(?:[Zz]|[+-]\d\d:\d\d)?"
_US_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_TIMESTAMP_PATTERNS = {
    "iso_space": rf"({_ISO_DATE} {_ISO_TIME}){_IGNORED_ZONE}",
    "iso_t": rf"({_ISO_DATE}[Tt]{_ISO_TIME}){_IGNORED_ZONE}",
    "us_12": rf"{_US_DATE} (0?[1-9]|1[0-2]):(\d\d:\d\d) [AaPp][Mm]",
    "us_24": rf"{_US_DATE} (\d\d?:\d\d(?::\d\d)?)",
}

TIMESTAMP_FORMATS = tuple(_TIMESTAMP_PATTERNS)


def is_missing(text: str) -> str:
    """Check whether the text is null, blank or a null marker. Never evaluates to null."""
    markers = ", ".join(map(literal, NULL_MARKERS))
    return f"({text} IS NULL OR trim({text}) IN ('', {markers}))"


def null_if_missing(text: str) -> str:
    """Replace a missing value with null, leaving other text unchanged."""
    return f"CASE WHEN NOT {is_missing(text)} THEN {text} END"


def is_integer_text(text: str) -> str:
    """Check whether the text is a number without a decimal point or exponent."""
    return f"{text} RLIKE {_anchor_pattern(_INTEGER)}"


def number(text: str) -> str:
    """Parse the text as a finite double."""
    value = f"try_cast({text} AS DOUBLE)"
    is_finite = f"abs({value}) < double('inf')"
    return f"CASE WHEN {text} RLIKE {_anchor_pattern(_NUMBER)} AND {is_finite} THEN {value} END"


def whole_number(text: str) -> str:
    """Parse the text as a 32-bit integer. ``2.0`` is valid; ``1.5`` is not."""
    value = f"try_cast({text} AS DOUBLE)"
    is_integral = f"{text} RLIKE {_anchor_pattern(_NUMBER)} AND {value} % 1 = 0"
    return f"CASE WHEN {is_integral} THEN try_cast({value} AS INT) END"


def wall_clock(text: str, forms: Sequence[str] = TIMESTAMP_FORMATS) -> str:
    """Parse the text as a ``TIMESTAMP_NTZ`` if it matches one of the formats in ``forms``."""
    branches = [(_matches_format(text, fmt), _read(text, fmt)) for fmt in forms]
    if separators := "".join(_ISO_SEPARATORS.get(fmt, "") for fmt in forms):
        # Fast path: most timestamps are plain ISO and can be cast without rewriting.
        iso_pattern = _anchor_pattern(rf"{_ISO_DATE}[{separators}]{_ISO_TIME}")
        branches.insert(
            0, (f"{text} RLIKE {iso_pattern}", f"try_cast({text} AS TIMESTAMP_NTZ)")
        )
    return case(branches)


def detect_timestamp_format(text: str) -> str:
    """Return the name of the format whose pattern matches. Invalid dates such as February 30 can still match."""
    return case((_matches_format(text, fmt), literal(fmt)) for fmt in TIMESTAMP_FORMATS)


def infer_column_format(text: str) -> str:
    """Infer a column's timestamp format from its first value, returning ``mixed`` if invalid and null if null."""
    return f"CASE WHEN {wall_clock(text)} IS NOT NULL THEN {detect_timestamp_format(text)} WHEN {text} IS NOT NULL THEN 'mixed' END"


def typed(text: str, data_type: str, forms: Sequence[str] = TIMESTAMP_FORMATS) -> str:
    """Parse the text as ``double``, ``int`` or ``timestamp_ntz``."""
    if data_type == "timestamp_ntz":
        return wall_clock(text, forms)
    return {"double": number, "int": whole_number}[data_type](text)


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"^ *+{pattern} *+\z")


def _matches_format(text: str, fmt: str) -> str:
    return f"{text} RLIKE {_anchor_pattern(_TIMESTAMP_PATTERNS[fmt])}"


def _read(text: str, fmt: str) -> str:
    """Rewrite a timestamp to ISO and cast it, since format-based parsers would apply the session time zone."""
    pattern = _anchor_pattern(_TIMESTAMP_PATTERNS[fmt])
    if fmt == "us_12":
        base_timestamp = f"try_cast(regexp_replace({text}, {pattern}, '$3-$1-$2 0:$5') AS TIMESTAMP_NTZ)"
        hour = f"try_cast(regexp_extract({text}, {pattern}, 4) AS INT) % 12"
        return f"{base_timestamp} + make_dt_interval(0, {hour} + if({text} ILIKE '%pm%', 12, 0))"
    if fmt == "us_24":
        return f"try_cast(regexp_replace({text}, {pattern}, '$3-$1-$2 $4') AS TIMESTAMP_NTZ)"
    return f"try_cast(upper(regexp_extract({text}, {pattern}, 1)) AS TIMESTAMP_NTZ)"
