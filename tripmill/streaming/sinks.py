"""Idempotent streaming sinks: replaying a micro-batch after a restart does not change the result."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmill.operators.joins import join_lookup
from tripmill.storage.folder import TableFolder
from tripmill.storage.partitions import PartitionedTable
from tripmill.storage.workspace import checkpoint
from tripmill.streaming.runtime import StreamJob


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by batch ID, where each micro-batch writes only its own partition.

    Each batch can be subpartitioned by the ``partition_by`` column.
    """

    folder: TableFolder
    name: str
    schema: StructType
    partition_by: str | None = None

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Overwrite the batch's partition with the table's columns from ``df`` and return the written rows."""
        projected_df = df.selectExpr(*self.schema.names)
        output_df = (
            projected_df.hint("rebalance", self.partition_by)
            if self.partition_by
            else projected_df
        )
        return self.folder.replace(
            f"{self.name}/batch_no={batch_id}", output_df, self.partition_by
        ).frame

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return self._with_batches().drop("batch_no")

    def before(self, batch_id: int) -> DataFrame:
        """Read the batches before ``batch_id``, excluding any rows left by a failed attempt at that batch."""
        return self._with_batches().filter(f"batch_no < {batch_id}").drop("batch_no")

    def _with_batches(self) -> DataFrame:
        return self.folder.read_or_empty(
            self.name, StructType(list(self.schema)).add("batch_no", "long")
        )


def append_to(df: DataFrame, folder: TableFolder, name: str) -> StreamJob:
    """Append using Spark's file sink, whose metadata log provides exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", folder.path(name))
    return StreamJob(
        name, folder, writer, lambda: folder.read_or_empty(name, df.schema)
    )


def overwrite_to(agg_df: DataFrame, folder: TableFolder, name: str) -> StreamJob:
    """Overwrite the table on each micro-batch. Intended for low-cardinality aggregations."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder.replace(name, batch_df)

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return StreamJob(
        name, folder, writer, lambda: folder.read_or_empty(name, agg_df.schema)
    )


def upsert_to(
    agg_df: DataFrame,
    folder: TableFolder,
    name: str,
    keys: Sequence[str],
    time_column: str,
) -> StreamJob:
    """Upsert updated aggregates by ``keys`` and ``time_column``, rewriting only the affected month partitions.

    Updates are full totals rather than deltas, so writes are idempotent. Each micro-batch is committed
    atomically. ``time_column`` must not contain nulls.
    """
    table = PartitionedTable(
        folder,
        name,
        agg_df.schema,
        f"concat_ws('-', year({time_column}), month({time_column}))",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = checkpoint(batch_df, months=f"collect_set({table.partition})")
        if updates.row_count:
            existing_df = table.read(set(updates.figures["months"]))
            unchanged_df = join_lookup(
                existing_df, updates, [*keys, time_column], "anti", may_be_hot=False
            )
            table.replace_partitions(unchanged_df.unionByName(updates.frame))

    return StreamJob(
        name,
        folder,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.read,
    )
