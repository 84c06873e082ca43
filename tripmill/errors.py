"""Exceptions raised when a job's input, settings or output fail validation."""

from collections.abc import Iterable


class TripmillError(Exception):
    """Base class for all errors that this library raises explicitly."""


class SettingsError(TripmillError, ValueError):
    """A setting is unknown, is out of range or conflicts with another."""


class TooFewRowsError(TripmillError, ValueError):
    """A source has fewer rows than the load requires, which suggests a broken download."""


class MissingColumnError(TripmillError, ValueError):
    """A source is missing a required column."""


class DownloadError(TripmillError):
    """A page failed to download from a feed that must be fetched in full."""


class RowCountMismatchError(TripmillError):
    """A target's row count does not match the number of rows loaded into it."""


def require_choice(setting: str, value: object, choices: Iterable[object]) -> None:
    """Raise ``SettingsError`` unless ``value`` is one of ``choices``."""
    allowed = list(choices)
    if value not in allowed:
        raise SettingsError(f"{setting} must be one of {allowed}, not {value!r}")
