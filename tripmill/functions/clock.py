"""Date and time arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``timestampdiff`` and ``date_trunc`` convert naive timestamps through the session time zone, which
shifts values near a DST transition. These expressions avoid that conversion.
"""

from datetime import datetime


def seconds_between(start: str, end: str) -> str:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def minutes_between(start: str, end: str) -> str:
    """Return the signed, fractional number of minutes from ``start`` to ``end``."""
    return f"({seconds_between(start, end)} / 60)"


def to_date(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc({to_date(timestamp)}, 'MONTH')"


def period_start(timestamp: str, duration: str) -> str:
    """Return the start of the timestamp's tumbling window of ``duration``, such as ``1 hour``.

    Can be used only once per ``select``, and drops rows with a null timestamp.
    """
    return f"window({timestamp}, '{duration}').start"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"
