"""Sensitivity analysis for the cleaning thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmill.functions.expressions import array, case, named, with_columns
from tripmill.operators.features import filter_valid_trips
from tripmill.operators.rules import Limits


@dataclass(frozen=True)
class _ThresholdSweep:
    """Candidate values for one threshold, strictest first. A trip passes one if ``<test> <value>`` is true."""

    test: str
    values: Sequence[int]

    def first_rung_met(self) -> str:
        """Return SQL for the 1-based index of the strictest threshold that the trip passes."""
        return case(
            (f"{self.test} {value}", index)
            for index, value in enumerate(self.values, start=1)
        )

    def values_from(self, start_index: str) -> str:
        """Return SQL for an array of the threshold at ``start_index`` and all looser ones."""
        return f"slice({array(self.values)}, {start_index}, {len(self.values)})"


def threshold_sensitivity(
    trips: DataFrame,
    max_fares: Sequence[int] = (200, 500, 1000),
    max_distances: Sequence[int] = (50, 100, 200),
    max_speeds: Sequence[int] = (60, 80, 100),
    min_seconds: Sequence[int] = (30, 60, 120),
) -> DataFrame:
    """Return the trip count and fare total retained under every combination of the given thresholds.

    Each trip is counted once, under the strictest thresholds it passes. Those few aggregates are then
    exploded to all looser combinations, which avoids cross joining the trips with the grid.
    """
    sweeps = {
        "max_fare": _ThresholdSweep("fare_amount <=", sorted(max_fares)),
        "max_distance": _ThresholdSweep("trip_distance <=", sorted(max_distances)),
        "max_mph": _ThresholdSweep("speed_mph <=", sorted(max_speeds)),
        "min_seconds": _ThresholdSweep(
            "rint(trip_duration_minutes * 6e7) / 1e6 >=",
            sorted(min_seconds, reverse=True),
        ),
    }
    loosest_limits = Limits(
        max_fare=max(max_fares),
        max_distance=max(max_distances),
        max_mph=max(max_speeds),
        min_minutes=min(min_seconds) / 60,
    )
    threshold_indices = named(
        **{name: sweep.first_rung_met() for name, sweep in sweeps.items()}
    )
    # Sum fares as decimals from here on, so that loosening a threshold can never lower a total through rounding.
    aggs = named(
        trip_count="count(*)", fare_sum="CAST(sum(fare_amount) AS DECIMAL(38, 18))"
    )
    # A zero row at the strictest thresholds ensures every combination appears, even if no trip passes it.
    zero_row_df = trips.sparkSession.range(1, numPartitions=1).select(
        named(**dict.fromkeys(sweeps, "1"), trip_count="0", fare_sum="0")
    )
    totals = (
        filter_valid_trips(trips, loosest_limits)
        .groupBy(*threshold_indices)
        .agg(*aggs)
        .unionByName(zero_row_df)
    )
    for name, sweep in sweeps.items():
        totals = with_columns(totals, {name: f"explode({sweep.values_from(name)})"})
    return totals.groupBy(*sweeps).agg(
        *named(trip_count="sum(trip_count)", fare_sum="double(sum(fare_sum))")
    )
