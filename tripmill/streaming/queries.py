"""Run the streaming jobs over the tables in a data directory until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmill.sources.tables import read_table
from tripmill.storage.folder import TableFolder
from tripmill.streaming import loads, matching, monitors
from tripmill.streaming.runtime import BATCH_BYTES, StreamJob, read_table_stream


def stream_files_to_stage(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Ingest all delivered files and return the transformed stage, restarting the stream once."""
    return _run_with_restart(
        loads.files_to_stage,
        read_table_stream(spark, data_dir, "export_files", batch_bytes),
    )


def stream_star_load(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Incrementally load trips into a star schema and return the resolved facts, restarting the stream once."""
    return _run_with_restart(
        loads.star_load, read_table_stream(spark, data_dir, "trips", batch_bytes)
    )


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return hourly trip counts and fares by zone, including late arrivals, restarting the stream once."""
    return _run_with_restart(
        monitors.hourly_demand, read_table_stream(spark, data_dir, "trips", batch_bytes)
    )


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return the deduplicated trips, restarting the stream once."""
    return _run_with_restart(
        matching.drop_repeats, read_table_stream(spark, data_dir, "trips", batch_bytes)
    )


def stream_rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of valid and rejected trips by day, vendor and rejection reason."""
    return monitors.outcome_counts(
        read_table_stream(spark, data_dir, "trips"), _create_scratch_folder(spark)
    ).catch_up()


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average speed per district over a one-hour window that slides every 15 minutes."""
    zones = read_table(spark, data_dir, "taxi_zones")
    return monitors.sliding_speed(
        read_table_stream(spark, data_dir, "trips"),
        zones,
        _create_scratch_folder(spark),
    ).catch_up()


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup sessions per zone, split at gaps longer than ten minutes."""
    return monitors.busy_spells(
        read_table_stream(spark, data_dir, "trips"), _create_scratch_folder(spark)
    ).catch_up()


def stream_match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new fare for each correction that joins to its trip within the match window."""
    trips, corrections = (
        read_table_stream(spark, data_dir, name)
        for name in ("trips", "trip_corrections")
    )
    return matching.match_corrections(
        trips, corrections, _create_scratch_folder(spark)
    ).catch_up()


def _run_with_restart(
    build_job: Callable[[DataFrame, TableFolder], StreamJob], stream_df: DataFrame
) -> DataFrame:
    """Stop the job after its first micro-batch, then rebuild it and resume from the checkpoint."""
    folder = _create_scratch_folder(stream_df.sparkSession)
    build_job(stream_df, folder).run_one_batch()
    return build_job(stream_df, folder).catch_up()


def _create_scratch_folder(spark: SparkSession) -> TableFolder:
    return TableFolder.scratch(spark, "stream")
