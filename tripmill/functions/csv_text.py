"""Parse a column of CSV text into lines, records and fields.

Spark's CSV reader applies one schema to all files and cannot distinguish records with too few fields
from those with too many. These expressions can, but support only one dialect: comma delimiters, LF or
CRLF, double quotes escaped by doubling, and an optional byte order mark (BOM). A quote that does not
open a field, or is never closed, is treated as a literal character.

All regex repetitions are atomic or possessive, so long fields cause no backtracking or stack growth.
"""

from tripmill.functions.expressions import let, literal

_BYTE_ORDER_MARK = r"'\uFEFF'"

# From the end of the previous record, skip the BOM (at the start of the text only) and any blank lines.
_RECORD_PREFIX = r"\G(?:\A\x{FEFF})?+(?: *+\r?\n)*+(?! *+\r?\z)"
_QUOTED_CONTENT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_UP_TO_QUOTE = r'(?>[^"\n]*)'
# Match a whole quoted field if the quote opens a field and is closed; otherwise match only the quote.
_QUOTE = rf'(?:(?<![^,\n\x{{FEFF}}])"{_QUOTED_CONTENT})?"'

_NON_BLANK_LINE = literal(rf"{_RECORD_PREFIX}([^\n]*)")
_RECORD = literal(
    rf"{_RECORD_PREFIX}({_UP_TO_QUOTE}(?:{_QUOTE}{_UP_TO_QUOTE})*+)(?:\n|\z)"
)
# Match one field and its trailing comma. Capture the quoted content, or else everything up to the comma.
_FIELD_CONTENT = literal(rf'"?((?<="){_QUOTED_CONTENT}(?=",)|(?<!")(?>[^,]*))"?,')


def lines(text: str) -> str:
    """Split the text into lines, including blank ones. A trailing newline does not add an empty line."""
    without_bom = (
        f"if(startswith({text}, {_BYTE_ORDER_MARK}), substr({text}, 2), {text})"
    )
    is_last_empty = rf"{text} IN ('', {_BYTE_ORDER_MARK}) OR endswith({text}, '\n')"
    return let(
        "pieces",
        rf"split({without_bom}, '\n')",
        f"slice(pieces, 1, size(pieces) - int({is_last_empty}))",
    )


def first_line(text: str) -> str:
    """Return the first non-blank line, or null if there is none."""
    return f"nullif(regexp_extract({text}, {_NON_BLANK_LINE}, 1), '')"


def records(text: str) -> str:
    """Extract all records, including the header. Quoted fields may span lines; blank lines are skipped."""
    return f"regexp_extract_all({text}, {_RECORD}, 1)"


def first_record(text: str) -> str:
    """Return the first record, or null if there is none."""
    return f"nullif(regexp_extract({text}, {_RECORD}, 1), '')"


def strip_carriage_return(record: str) -> str:
    """Strip the trailing CR that a CRLF ending leaves on an extracted line or record."""
    return rf"if(endswith({record}, '\r'), substr({record}, 1, length({record}) - 1), {record})"


def is_blank(line: str) -> str:
    """Check whether the line is empty or contains only spaces."""
    return f"(trim({line}) = '')"


def fields(record: str) -> str:
    """Split a record into fields without their outer quotes. Pass each through ``unescape_quotes``."""
    return f"""if(contains({record}, '"'), {_extract_quoted_fields(record)}, split({record}, ','))"""


def unescape_quotes(field: str) -> str:
    """Unescape the doubled quotes in an element of ``fields``."""
    return f"""replace({field}, '""', '"')"""


def parse_header(header: str) -> str:
    """Parse a header record into column names."""
    stripped_header = rf"regexp_replace({header}, '\r\\z', '')"
    return f"transform({_extract_quoted_fields(stripped_header)}, name -> {unescape_quotes('name')})"


def _extract_quoted_fields(record: str) -> str:
    return f"regexp_extract_all({record} || ',', {_FIELD_CONTENT}, 1)"
