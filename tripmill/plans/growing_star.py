"""A star schema loaded incrementally by delivery, with stable surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.operators.keys import (
    DIMENSIONS,
    Dimension,
    aggregate_member_occurrences,
    merge_members,
)
from tripmill.operators.star import (
    FACT_TABLE,
    Dimensions,
    Star,
    attach_keys,
    project_fact,
)
from tripmill.storage.folder import TableFolder
from tripmill.storage.workspace import MaterializedDataFrame


class IncrementalStar:
    """Appends new dimension members and writes each delivery's facts to a separate partition.

    Members are written before the facts that reference them, so an interrupted load leaves no
    orphaned keys and is safe to retry. Concurrent loads into the same folder are not supported.
    """

    def __init__(self, folder: TableFolder, order: Sequence[str] = ("trip_seq",)):
        self.folder = folder
        self.order = order

    def load(self, trips: DataFrame, delivery_id: int) -> int:
        """Load a delivery of valid trips and return the number of facts added, or 0 if already loaded."""
        partition = f"{FACT_TABLE}/delivery={delivery_id}"
        if self.folder.is_committed(partition):
            return 0
        facts = project_fact(attach_keys(trips, self.add_members(trips)), self.order)
        return self.folder.replace(partition, facts).row_count

    def add_members(self, trips: DataFrame) -> Dimensions:
        """Append new time slots and payment types, and return both updated dimensions in full."""
        occurrences = aggregate_member_occurrences(trips, self.order)
        return {
            dimension: self._extend(dimension, occurrences) for dimension in DIMENSIONS
        }

    def facts(self) -> DataFrame:
        """Read the fact table, including the ``delivery`` partition column."""
        return self.folder.read(FACT_TABLE)

    def read(self) -> Star:
        """Read the dimension and fact tables."""
        tables = {
            dimension: self.folder.read(dimension.table) for dimension in DIMENSIONS
        }
        return Star(
            {
                dimension: MaterializedDataFrame(df, df.count())
                for dimension, df in tables.items()
            },
            self.facts(),
        )

    def _extend(
        self, dimension: Dimension, occurrences: MaterializedDataFrame
    ) -> MaterializedDataFrame:
        existing_df = occurrences.frame.selectExpr(
            f"0L AS {dimension.id}", *dimension.member
        ).limit(0)
        table_exists = self.folder.exists(dimension.table)
        if table_exists:
            existing_df = self.folder.read(dimension.table, existing_df.schema)
        all_members, new_members = merge_members(existing_df, occurrences, dimension)
        if new_members.row_count or not table_exists:
            self.folder.append(dimension.table, new_members.frame)
        return all_members
