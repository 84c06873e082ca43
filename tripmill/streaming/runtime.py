"""Run streaming jobs and read stored tables as streaming sources."""

import contextlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmill.session import get_shuffle_partitions
from tripmill.sources.tables import SCHEMAS
from tripmill.storage.folder import TableFolder

BATCH_BYTES = 256 * 2**30

_POLL_INTERVAL_SECONDS = 0.05
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """An unstarted streaming query and its sink, with a ``read`` callable that returns the output so far.

    Offsets and state are checkpointed next to the table, so a job rebuilt on the same folder resumes.
    Set ``large_state`` to keep state on disk in RocksDB when it grows with the number of trips.
    """

    name: str
    folder: TableFolder
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    large_state: bool = False

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query with a trigger, such as ``processingTime="1 minute"``.

        By default, micro-batches run back to back.
        """
        spark = self.folder.spark
        defaults = {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))}
        writer = self.writer.option(
            "checkpointLocation", self.folder.path(f"_checkpoints/{self.name}")
        )
        with _temporary_conf_defaults(
            spark,
            {**defaults, **_ROCKSDB_STATE_STORE_CONF} if self.large_state else defaults,
        ):
            return writer.trigger(
                **(trigger or {"processingTime": "0 seconds"})
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def run_one_batch(self) -> None:
        """Process one micro-batch and stop. The long trigger interval prevents a second one from starting."""
        query = self.start(processingTime="3650 days")
        try:
            while not query.lastProgress and not query.awaitTermination(
                _POLL_INTERVAL_SECONDS
            ):
                pass
        finally:
            query.stop()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table's files from ``data_dir`` in micro-batches of up to ``batch_bytes`` (at least one file)."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    path_glob = f"{str(data_dir).rstrip('/')}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_glob)
    )


@contextlib.contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys.

    A streaming query copies the session config on start, so the keys can be unset right afterwards.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
