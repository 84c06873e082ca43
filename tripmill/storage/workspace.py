"""Helpers for the shared scratch directory and for checkpointing DataFrames with row counts."""

import functools
import tempfile
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from tripmill.errors import SettingsError
from tripmill.functions.expressions import named
from tripmill.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class MaterializedDataFrame:
    """A DataFrame backed by shared storage, with metrics collected during the write.

    Operators use ``row_count`` to choose between a broadcast and a shuffle, or between one task and many.
    """

    frame: DataFrame
    row_count: int
    figures: dict[str, Any] = field(default_factory=dict)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    If none is configured, only local sessions fall back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise SettingsError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, **aggregates: str) -> MaterializedDataFrame:
    """Materialize and count ``rows``, using a reliable checkpoint that survives executor loss.

    ``aggregates`` are evaluated in the same pass and returned in ``figures``.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    observed_df, observation = observe(
        rows,
        row_count="count(*)",
        last_partition="max(spark_partition_id())",
        **aggregates,
    )
    checkpointed_df = observed_df.checkpoint()
    metrics = observation.get
    if not metrics.pop("last_partition"):
        # All rows are already in one partition. Telling the planner avoids downstream shuffles.
        checkpointed_df = checkpointed_df.coalesce(1)
    return MaterializedDataFrame(checkpointed_df, metrics.pop("row_count"), metrics)


def observe(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Evaluate ``aggregates`` during the next action on the returned DataFrame, with no extra scan."""
    observation = Observation()
    return rows.observe(observation, *named(**aggregates)), observation


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created once per process and removed on exit."""
    return tempfile.TemporaryDirectory(prefix="tripmill-", ignore_cleanup_errors=True)
