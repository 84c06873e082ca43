"""Trip version history with validity intervals (SCD Type 2)."""

import functools

from pyspark.sql import DataFrame

from tripmill.functions.expressions import all_of, named
from tripmill.operators.features import with_features
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import with_row_number
from tripmill.operators.parsing import nan_to_null
from tripmill.operators.rules import DEFAULT_LIMITS, Limits, all_rules
from tripmill.schema import DERIVED_MEASURES, TRIP_FIELDS
from tripmill.storage.folder import TableFolder
from tripmill.storage.segments import SegmentedTable
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_VERSION_COLUMNS = ("trip_seq", "correction_id", "is_void", "valid_from", *TRIP_FIELDS)


class TripHistory:
    """Stores each original trip, then its corrections by issue time and id, uncleaned and including voids.

    A merge writes the full history of only the affected trips to a new segment, which supersedes their
    earlier rows. Corrections may arrive out of order and more than once.
    """

    def __init__(self, folder: TableFolder, limits: Limits = DEFAULT_LIMITS):
        self.limits = limits
        self._table = SegmentedTable(folder, "history")

    def create(self, trips: DataFrame) -> None:
        """Write each of ``trips`` as version 1, with an unbounded validity interval."""
        initial_versions = trips.selectExpr(
            "trip_seq",
            "1 AS version_no",
            "CAST(NULL AS BIGINT) AS correction_id",
            "false AS is_void",
            *(
                f"CAST(NULL AS TIMESTAMP_NTZ) AS {bound}"
                for bound in ("valid_from", "valid_to")
            ),
            *TRIP_FIELDS,
        )
        self._table.write(self._judged(initial_versions))

    def merge(self, corrections: DataFrame) -> None:
        """Insert new corrections and close the validity intervals of the versions they supersede."""
        segments = self._table.segments()
        incoming_df = corrections.selectExpr(
            "trip_seq",
            "correction_id",
            "is_void",
            "issued_at AS valid_from",
            *(f"if(is_void, NULL, {name}) AS {name}" for name in TRIP_FIELDS),
        )
        existing_df = self._table.read(segments[1:]).frame.filter(
            "correction_id IS NOT NULL"
        )
        new_versions = checkpoint(
            incoming_df.dropDuplicates(["correction_id"]).join(
                existing_df, "correction_id", "anti"
            )
        )
        if not new_versions.row_count:
            return
        affected_keys = MaterializedDataFrame(
            new_versions.frame.select("trip_seq").distinct(), new_versions.row_count
        )
        history_df = join_lookup(
            self.read(), affected_keys, ["trip_seq"], "semi"
        ).select(*_VERSION_COLUMNS)
        self._table.write(
            self._judged(
                _with_validity_intervals(history_df.unionByName(new_versions.frame))
            ),
            after=segments,
        )

    def read(self) -> DataFrame:
        """Return each version with its ``version_no``, validity interval and a ``loadable`` flag for valid trips.

        ``valid_from`` is null for the original version. ``valid_to`` is exclusive, and null for the latest version.
        """
        layers = [
            self._table.read([segment]).frame.selectExpr("*", f"{layer} AS layer")
            for layer, segment in enumerate(self._table.segments())
        ]
        df = functools.reduce(lambda left, right: left.union(right), layers)
        if len(layers) > 1:
            latest_layers = checkpoint(
                df.filter("layer > 0")
                .groupBy("trip_seq")
                .agg(*named(newest="max(layer)"))
            )
            df = join_lookup(
                df, latest_layers, ["trip_seq"], "left", few_match=True
            ).filter("layer = coalesce(newest, 0)")
        return df.drop("layer", "newest")

    def _judged(self, versions: DataFrame) -> DataFrame:
        return with_features(nan_to_null(versions), DERIVED_MEASURES).selectExpr(
            "trip_seq",
            "int(version_no) AS version_no",
            "correction_id",
            "is_void",
            "valid_from",
            "valid_to",
            *TRIP_FIELDS,
            f"({all_of(all_rules(self.limits).values())}) IS TRUE AS loadable",
        )


def _with_validity_intervals(versions: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to``. A self-join avoids shuffling all versions of a trip to one task."""
    order_by = ["valid_from", "correction_id"]
    numbered_df = checkpoint(
        with_row_number(checkpoint(versions), ["trip_seq"], order_by, "version_no")
    ).frame
    next_versions = numbered_df.selectExpr(
        "trip_seq", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return numbered_df.join(next_versions, ["trip_seq", "version_no"], "left")
