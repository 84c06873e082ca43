"""SparkSession setup and the configurable size limits used by operators."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_ROWS_KEY = "spark.tripmill.broadcastRows"
TASK_ROWS_KEY = "spark.tripmill.taskRows"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, so cache their generated code and skip stack trace capture.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also work with any other session, in any time zone."""
    builder = SparkSession.builder.appName("tripmill").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, assuming narrow rows."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to sort in a single task, assuming narrow rows."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for fixed-size shuffles: the configured value, or else the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
