"""Validation rules for trips.

A rule is a named SQL predicate, and a rule set is an ordered mapping. Filters, funnels and the
quarantine all share these definitions. A predicate that evaluates to null counts as a failure.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmill.errors import SettingsError
from tripmill.functions.expressions import all_of, case, literal, with_columns
from tripmill.schema import DROPOFF_POINT, PICKUP_POINT, REQUIRED_FIELDS, TIMES
from tripmill.storage.report import Report

Rules = Mapping[str, str]


@dataclass(frozen=True)
class Limits:
    """Validation thresholds for trips. The minimum fare and distance are exclusive."""

    min_fare: float = 0
    max_fare: float = 500
    min_distance: float = 0
    max_distance: float = 100
    min_minutes: float = 1
    max_mph: float = 80
    # The city's bounding box in degrees; bounds are inclusive.
    south: float = 40.4
    north: float = 41.0
    west: float = -74.3
    east: float = -73.5

    def __post_init__(self) -> None:
        for name, limit in vars(self).items():
            if not isinstance(limit, int | float) or not math.isfinite(limit):
                raise SettingsError(f"{name} must be a finite number, not {limit!r}")

    def fare(self) -> str:
        """Return a predicate checking that the fare is in range. NaN compares greater than any limit."""
        return f"fare_amount > {self.min_fare} AND fare_amount <= {self.max_fare}"

    def distance(self) -> str:
        """Return a predicate checking that the distance is in range."""
        return f"trip_distance > {self.min_distance} AND trip_distance <= {self.max_distance}"

    def in_box(self, *points: Sequence[str]) -> str:
        """Return a predicate checking that all (latitude, longitude) column pairs are in the bounding box."""
        return all_of(
            f"{latitude} >= {self.south} AND {latitude} <= {self.north}"
            f" AND {longitude} >= {self.west} AND {longitude} <= {self.east}"
            for latitude, longitude in points
        )

    def in_box_where_present(self) -> str:
        """Return the bounding box predicate for pickup and drop-off; rows from files without coordinates pass."""
        return f"NOT has_coordinates OR ({self.in_box(*BOTH_ENDS)})"

    def plausible(self) -> str:
        """Return a predicate checking minimum duration and maximum speed. Requires both derived columns."""
        return f"trip_duration_minutes >= {self.min_minutes} AND speed_mph <= {self.max_mph}"


DEFAULT_LIMITS = Limits()
BOTH_ENDS = (PICKUP_POINT, DROPOFF_POINT)


def all_not_null(columns: Iterable[str]) -> str:
    """Return a predicate checking that all the given columns are non-null."""
    return all_of(f"{name} IS NOT NULL" for name in columns)


def cleaning_rules(
    limits: Limits = DEFAULT_LIMITS, points: Sequence[Sequence[str]] = ()
) -> Rules:
    """Return the rules for source columns, including a bounding box check if ``points`` are given."""
    bbox_rule = {"coordinates": limits.in_box(*points)} if points else {}
    return {
        "fare": limits.fare(),
        "distance": limits.distance(),
        **bbox_rule,
        "required": all_not_null(REQUIRED_FIELDS),
    }


def motion_rules(limits: Limits = DEFAULT_LIMITS) -> Rules:
    """Return the rules for trip timestamps, duration and speed."""
    return {"times": all_not_null(TIMES), "plausible": limits.plausible()}


def all_rules(
    limits: Limits = DEFAULT_LIMITS, points: Sequence[Sequence[str]] = ()
) -> Rules:
    """Return the cleaning and motion rules in the order a job applies them."""
    return {**cleaning_rules(limits, points), **motion_rules(limits)}


def first_failed_rule(rules: Rules) -> str:
    """Return an expression for the name of a row's first failed rule; null if all pass."""
    return case(_failure_conditions(rules))


def all_failed_rules(rules: Rules) -> str:
    """Return an expression for the comma-separated names of a row's failed rules; empty if all pass."""
    name_exprs = ", ".join(case([failure]) for failure in _failure_conditions(rules))
    return f"concat_ws(',', {name_exprs})"


def removed_percent(removed: str, initial: str) -> str:
    """Return an expression for the percentage of rows removed; null if the initial count is zero.

    Rounds half up to one decimal place using integer arithmetic.
    """
    return f"((2000 * ({removed}) + {initial}) DIV nullif(2 * {initial}, 0)) / 10"


def funnel_counts(rules: Rules, failed_rule_col: str) -> dict[str, str]:
    """Return aggregates over a ``first_failed_rule`` column that count removed and remaining rows per rule."""
    counts, remaining = {}, "count(*)"
    for name in rules:
        removed = f"count_if({failed_rule_col} = {literal(name)})"
        remaining = f"{remaining} - {removed}"
        counts |= {f"removed_by_{name}": removed, f"left_after_{name}": remaining}
    return counts


def filter_all_rules(
    df: DataFrame, rules: Rules, report: Report | None = None, section: str = "rules"
) -> DataFrame:
    """Keep rows that pass every rule, recording per-rule removal counts in ``report`` if given."""
    if report is None:
        return df.filter(all_of(rules.values()))
    flagged_df = report.watch(
        section,
        with_columns(df, {"_failed": first_failed_rule(rules)}),
        initial_rows="count(*)",
        **funnel_counts(rules, "_failed"),
        removed_rows="count(_failed)",
        final_rows="count(*) - count(_failed)",
        removed_pct=removed_percent("count(_failed)", "count(*)"),
    )
    return flagged_df.filter("_failed IS NULL").drop("_failed")


def _failure_conditions(rules: Rules) -> list[tuple[str, str]]:
    return [(f"({rule}) IS NOT TRUE", literal(name)) for name, rule in rules.items()]
