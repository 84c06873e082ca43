"""Merge corrections into a stored table of valid trips."""

from pyspark.sql import DataFrame

from tripmill.functions.expressions import all_of, named
from tripmill.operators.features import filter_valid_trips, with_features
from tripmill.operators.joins import join_lookup
from tripmill.operators.rules import DEFAULT_LIMITS, Limits, all_rules
from tripmill.schema import DERIVED_MEASURES, TRIP_FIELDS
from tripmill.storage.folder import TableFolder
from tripmill.storage.segments import SegmentedTable
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_VALUE_COLUMNS = (*TRIP_FIELDS, *DERIVED_MEASURES)
_VERSION = "struct(issued_at, correction_id)"


class CorrectedTrips:
    """A merge-on-read trip table with a base segment and one delta segment per merge.

    A merge neither reads nor rewrites the base, so its cost depends only on the corrections. Every change
    is versioned by its source correction, and a deleted trip leaves a tombstone with null values. Merges
    are therefore idempotent, and corrections may arrive out of order across any number of merges.
    """

    def __init__(self, folder: TableFolder, limits: Limits = DEFAULT_LIMITS):
        self.limits = limits
        self._table = SegmentedTable(folder, "trips")

    def create(self, trips: DataFrame) -> None:
        """Write the valid rows of ``trips`` as the base segment, without a shuffle."""
        self._table.write(
            filter_valid_trips(trips, self.limits).selectExpr(
                "trip_seq",
                "true AS was_loaded",
                "CAST(NULL AS TIMESTAMP_NTZ) AS issued_at",
                "CAST(NULL AS BIGINT) AS correction_id",
                "false AS is_deleted",
                *_VALUE_COLUMNS,
            )
        )

    def merge(self, corrections: DataFrame) -> None:
        """Upsert the latest correction for each trip. A void or invalid correction deletes the trip."""
        segments = self._table.segments()
        changes = self._changes(corrections)
        if delta_segments := segments[1:]:
            stored_versions = (
                self._table.read(delta_segments)
                .frame.groupBy("trip_seq")
                .agg(*named(held=f"max({_VERSION})"))
            )
            newer_changes = checkpoint(
                changes.join(stored_versions, "trip_seq", "left").filter(
                    f"(held >= {_VERSION}) IS NOT TRUE"
                )
            )
            if not newer_changes.row_count:
                return
            changes = newer_changes.frame.drop("held")
        self._table.write(changes, after=segments)

    def compact(self) -> None:
        """Compact all segments into a new base.

        Run this before the changes exceed the broadcast threshold, so reads avoid shuffling the base.
        """
        self._table.write(self._latest_rows())

    def read(self) -> DataFrame:
        """Return the current trips, each with its ``origin``: kept, updated or inserted."""
        origin_expr = "CASE WHEN correction_id IS NULL THEN 'kept' WHEN was_loaded THEN 'updated' ELSE 'inserted' END"
        return (
            self._latest_rows()
            .filter("NOT is_deleted")
            .selectExpr("trip_seq", *_VALUE_COLUMNS, f"{origin_expr} AS origin")
        )

    def _changes(self, corrections: DataFrame) -> DataFrame:
        """Return the latest correction for each trip, projected to the table's schema."""
        latest_expr = (
            f"max(struct(issued_at, correction_id, is_void, {', '.join(TRIP_FIELDS)}))"
        )
        is_valid = all_of(all_rules(self.limits).values())
        latest_df = (
            corrections.groupBy("trip_seq")
            .agg(*named(last=latest_expr))
            .selectExpr("trip_seq", "last.*")
        )
        return (
            with_features(latest_df, DERIVED_MEASURES)
            .selectExpr("*", f"is_void OR ({is_valid}) IS NOT TRUE AS is_deleted")
            .selectExpr(
                "trip_seq",
                "false AS was_loaded",
                "issued_at",
                "correction_id",
                "is_deleted",
                *(f"if(is_deleted, NULL, {name}) AS {name}" for name in _VALUE_COLUMNS),
            )
        )

    def _latest_rows(self) -> DataFrame:
        """Return the latest version of each trip. Only changed trips are aggregated; the rest pass through."""
        base_segment, *delta_segments = self._table.segments()
        base_df = self._table.read([base_segment]).frame
        changes = self._table.read(delta_segments)
        changed_keys = MaterializedDataFrame(
            changes.frame.select("trip_seq"), changes.row_count
        )
        matched_df = join_lookup(
            base_df, changed_keys, ["trip_seq"], "semi", may_be_hot=False
        )
        unchanged_df = join_lookup(
            base_df, changed_keys, ["trip_seq"], "anti", may_be_hot=False
        )
        latest_expr = f"max(struct(issued_at, correction_id, is_deleted, {', '.join(_VALUE_COLUMNS)}))"
        versions_by_trip = matched_df.unionByName(changes.frame).groupBy("trip_seq")
        latest_df = versions_by_trip.agg(
            *named(was_loaded="bool_or(was_loaded)", last=latest_expr)
        )
        return unchanged_df.unionByName(
            latest_df.select("trip_seq", "was_loaded", "last.*")
        )
