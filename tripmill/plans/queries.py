"""Entry points for running the load jobs against a data folder.

Each job writes to a new folder. If ``spark.tripmill.workFolder`` is set on the session, staged jobs
use a fixed subfolder there instead, and each run overwrites the previous run's stage outputs.
"""

import contextlib
import dataclasses
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.expressions import named
from tripmill.operators import cleaning, star
from tripmill.operators.cleaning import CleaningConfig
from tripmill.operators.features import with_features
from tripmill.operators.keys import DIMENSIONS
from tripmill.operators.parsing import nan_to_null, cast_fields
from tripmill.operators.star import (
    FACT_KEYS,
    FACT_TABLE,
    MEMBER_COLUMNS,
    StarLayout,
    build_star,
)
from tripmill.plans import daily_facts, load
from tripmill.plans.combine import build_combined_star
from tripmill.plans.corrections import CorrectedTrips
from tripmill.plans.growing_star import IncrementalStar
from tripmill.plans.history import TripHistory
from tripmill.plans.ingest import DeliverySource, FeedSource, TableSource
from tripmill.plans.job import Job
from tripmill.plans.monthly_trips import MonthlyTrips
from tripmill.plans.settings import JobSettings, variant
from tripmill.plans.versions import VersionedStar
from tripmill.quality.audit import diff_stars
from tripmill.schema import (
    MEASURES,
    PICKUP_POINT,
    REQUIRED_FIELDS,
    TIME_SLOT,
    TIMES,
    TRIP_FIELDS,
)
from tripmill.sources import deliveries
from tripmill.sources.feed import RetryPolicy
from tripmill.sources.tables import (
    read_existing_dimensions,
    read_table,
    read_valid_gps_trips,
    read_valid_trips,
    table_path,
)
from tripmill.storage.database import Database, DatabaseSettings
from tripmill.storage.folder import TableFolder
from tripmill.storage.report import Report
from tripmill.storage.workspace import MaterializedDataFrame

_WORK_FOLDER_KEY = "spark.tripmill.workFolder"
_FEBRUARY = "TIMESTAMP_NTZ '2019-02-01 00:00:00'"
_MARCH = "TIMESTAMP_NTZ '2019-03-01 00:00:00'"
_RECEIVED_BEFORE_MARCH = f"received_at < {_MARCH}"
_RECEIVED_SINCE_MARCH = f"received_at >= {_MARCH}"
_MONTHLY_DELIVERIES = {
    1: f"received_at < {_FEBRUARY}",
    2: f"received_at >= {_FEBRUARY} AND {_RECEIVED_BEFORE_MARCH}",
    3: _RECEIVED_SINCE_MARCH,
}
_WITHOUT_BOX = CleaningConfig(box="off")


def feed_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: download, validate, clean, transform and load the feed. Return the resolved facts."""
    return _run_and_resolve_facts(
        spark, variant("feed", FeedSource(table_path(data_dir, "feed_pages")))
    )


def open_feed_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a feed of unknown length, inferring each timestamp column's format from its first value."""
    source = FeedSource(table_path(data_dir, "feed_pages"), RetryPolicy("any", 3))
    overrides = {
        "min_rows": 1000,
        "stored_stages": ("raw", "clean"),
        "described_features": (),
    }
    job = _create_job(spark, variant("verified", source, traceable=True, **overrides))
    facts = job.run().resolved_facts()
    formats = job.report.sections["time_forms"]
    format_cols = (
        F.lit(formats[col]).cast("string").alias(name)
        for col, name in deliveries.FORMAT_COLUMNS.items()
    )
    return facts.select(
        *source.order, *format_cols, *FACT_KEYS, *MEASURES, *MEMBER_COLUMNS
    )


def export_files_to_star_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the delivered files that pass every check, with surrogate keys starting at 1."""
    source = DeliverySource(table_path(data_dir, "export_files"), columns=TRIP_FIELDS)
    return _run_and_resolve_facts(spark, variant("strict", source))


def raw_trips_to_star_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw trips with one timestamp format and positional payment ids, then verify the row counts."""
    source = TableSource(table_path(data_dir, "raw_trips"), columns=TRIP_FIELDS)
    return _run_and_resolve_facts(
        spark,
        variant(
            "verified",
            source,
            cleaning=CleaningConfig(box="off", time_forms=("iso_space",)),
        ),
    )


def gps_trips_to_star_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a subset of the GPS trip columns. Payment type is omitted, so it is 'unknown' for every fact."""
    columns = (*TIMES, "fare_amount", "trip_distance", "passenger_count", *PICKUP_POINT)
    return _run_and_resolve_facts(
        spark,
        variant(
            "narrow", TableSource(table_path(data_dir, "gps_trips"), columns=columns)
        ),
    )


def gps_trips_to_flat_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load denormalized facts and both dimensions. Return each fact with its time slot and payment keys."""
    job = _create_job(
        spark,
        variant("flat", TableSource(table_path(data_dir, "gps_trips")), traceable=True),
    )
    dimensions = job.run().dimensions
    # Denormalized facts lack the weekday join key, so look up time slots using the transformed stage.
    keyed_df = star.attach_keys(job.stage("transformed"), dimensions)
    return keyed_df.selectExpr(
        "trip_seq", *MEASURES, "pickup_hour", "payment_type", *FACT_KEYS
    )


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's raw stage: every data line from the successfully fetched pages, as strings."""
    return _create_job(
        spark, variant("feed", FeedSource(table_path(data_dir, "feed_pages")))
    ).stage("raw")


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw stage for GPS trips, committed after the required-column and row-count checks pass."""
    return _create_job(
        spark, JobSettings(TableSource(table_path(data_dir, "gps_trips")))
    ).stage("raw")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean stage for the untyped raw trips."""
    source = TableSource(table_path(data_dir, "raw_trips"))
    return _create_job(
        spark, JobSettings(source, min_rows=0, stored_stages=("clean",))
    ).stage("clean")


def clean_trips_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-column clean stage from the delivered files that contain those columns."""
    report = Report.scratch(spark, "narrow-clean")
    files = read_table(spark, data_dir, "export_files")
    raw_df = deliveries.read_required_columns(
        files, (*REQUIRED_FIELDS, *PICKUP_POINT), report
    )
    return report.store(
        "clean", cleaning.clean_trips(raw_df, CleaningConfig(box="pickup"), report)
    ).frame


def transform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current feed's transformed stage: valid trips with all columns and derived features."""
    settings = dataclasses.replace(_current_feed_settings(data_dir), stored_stages=())
    return _create_job(spark, settings).stage("transformed")


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trips into a star schema and aggregate the loaded facts by dimension keys."""
    report = Report.scratch(spark, "star")
    return load.replace_star(
        build_star(read_valid_trips(spark, data_dir)), report.folder, report
    ).summary()


def run_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on GPS trips with the default settings and return each output's row count."""
    job = _create_job(
        spark, JobSettings(TableSource(table_path(data_dir, "gps_trips")))
    )
    job.run()
    return job.outputs().drop("written_by_run")


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a run before its transform stage completes, then resume it."""

    def interrupt_transform(stage: str, output: MaterializedDataFrame) -> None:
        if stage == "transformed":
            raise InterruptedError("stopped to rehearse a restart")

    settings = _current_feed_settings(data_dir)
    interrupted_job = Job(spark, settings, audit=interrupt_transform)
    with contextlib.suppress(InterruptedError):
        interrupted_job.run()
    resumed_job = Job(spark, settings, interrupted_job.run_id)
    resumed_job.run()
    return resumed_job.outputs().drop("step")


def reload_replaces_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips received before March, then the rest twice. Only the last batch remains, without duplicates."""
    report = Report.scratch(spark, "star")
    trips = read_valid_trips(spark, data_dir)
    for batch_filter in (
        _RECEIVED_BEFORE_MARCH,
        _RECEIVED_SINCE_MARCH,
        _RECEIVED_SINCE_MARCH,
    ):
        loaded_star = load.replace_star(
            build_star(trips.filter(batch_filter)), report.folder, report
        )
    return loaded_star.summary()


def load_star_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into the session's configured database and return row counts computed there."""
    database = Database(spark, DatabaseSettings.from_session(spark))
    load.replace_star(
        build_star(read_valid_trips(spark, data_dir)),
        database,
        Report.scratch(spark, "publish"),
    )
    return load.loaded_row_counts(database)


def write_jdbc_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a database table with fact totals by dimension keys, and read it back."""
    database = Database(spark, DatabaseSettings.from_session(spark, "totals"))
    return database.replace(
        "trip_totals", build_star(read_valid_trips(spark, data_dir)).summary()
    ).frame


def loaded_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GPS trips' star schema to a folder and read back the row counts."""
    report = Report.scratch(spark, "star")
    load.replace_star(
        build_star(read_valid_gps_trips(spark, data_dir)), report.folder, report
    )
    return load.loaded_row_counts(report.folder)


def write_csv_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw trips, stage them as CSV and read them back as the next stage would."""
    folder = TableFolder.scratch(spark, "csv-stage", "csv")
    return folder.replace(
        "typed", cast_fields(read_table(spark, data_dir, "raw_trips"))
    ).frame


def write_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid GPS trips as CSV, including derived features, and read them back."""
    folder = TableFolder.scratch(spark, "csv-stage", "csv")
    return folder.replace(
        "transformed", nan_to_null(read_valid_gps_trips(spark, data_dir))
    ).frame


def attach_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts for the valid trips that match both existing dimensions."""
    report = Report.scratch(spark, "known-keys")
    trips = read_valid_trips(spark, data_dir).selectExpr(
        "trip_seq", *MEASURES, *MEMBER_COLUMNS
    )
    keyed_df = star.attach_known_keys(
        trips, read_existing_dimensions(spark, data_dir), report
    )
    return report.store(FACT_TABLE, star.project_fact(keyed_df, ["trip_seq"])).frame


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new members from valid trips into a copy of the existing dimensions and return all members."""
    folder = TableFolder.scratch(spark, "dimensions")
    existing = read_existing_dimensions(spark, data_dir)
    for dimension, df in existing.items():
        folder.replace(dimension.table, df)
    IncrementalStar(folder).add_members(read_valid_trips(spark, data_dir))
    time_dim, payment_dim = (
        folder.read(dimension.table, existing[dimension].schema)
        .join(
            existing[dimension].selectExpr(dimension.id, "true AS is_known"),
            dimension.id,
            "left",
        )
        .selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.id} AS member_id",
            *dimension.member,
            "is_known",
        )
        for dimension in DIMENSIONS
    )
    return time_dim.unionByName(payment_dim, allowMissingColumns=True).selectExpr(
        "dimension", "member_id", *MEMBER_COLUMNS, "is_known IS NULL AS is_new"
    )


def append_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load three monthly deliveries, replaying the second, and return the facts."""
    target = IncrementalStar(TableFolder.scratch(spark, "star"))
    trips = read_valid_trips(spark, data_dir)
    for delivery_id in (1, 2, 2, 3):
        target.load(trips.filter(_MONTHLY_DELIVERIES[delivery_id]), delivery_id)
    return star.project_fact(target.facts(), ["trip_seq", "int(delivery) AS delivery"])


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition trips received before March by pickup date, backfill the rest and summarize the changes."""
    folder = TableFolder.scratch(spark, "daily-facts")
    trips = read_valid_trips(spark, data_dir)
    daily_facts.add_trips(folder, trips.filter(_RECEIVED_BEFORE_MARCH), load_no=1)
    daily_facts.add_trips(folder, trips.filter(_RECEIVED_SINCE_MARCH), load_no=2)
    return daily_facts.summarize_partitions(folder, load_no=2)


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid trips, merge in all corrections and return the resulting table."""
    table = CorrectedTrips(TableFolder.scratch(spark, "corrected-trips"))
    table.create(read_table(spark, data_dir, "trips"))
    table.merge(read_table(spark, data_dir, "trip_corrections"))
    return table.read()


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip history through February, merge in later corrections and return all versions."""
    history = TripHistory(TableFolder.scratch(spark, "history"))
    corrections = read_table(spark, data_dir, "trip_corrections")
    history.create(read_table(spark, data_dir, "trips"))
    history.merge(corrections.filter(f"issued_at < {_MARCH}"))
    history.merge(corrections.filter(f"issued_at >= {_MARCH}"))
    return history.read()


def publish_star_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load, a failed load, another load and a rollback, summarizing the visible snapshot after each."""

    def interrupt_before_facts(table: str) -> None:
        if table == DIMENSIONS[-1].table:
            raise InterruptedError("stopped to rehearse a broken load")

    target = VersionedStar(TableFolder.scratch(spark, "versions"))
    trips = read_valid_trips(spark, data_dir)
    snapshots = []
    for delivery_id, on_stored in ((1, None), (2, interrupt_before_facts), (3, None)):
        with contextlib.suppress(InterruptedError):
            target.publish(
                build_star(trips.filter(_MONTHLY_DELIVERIES[delivery_id])), on_stored
            )
        snapshots.append(target.current())
    target.roll_back()
    snapshots.append(target.current())
    summaries = (
        snapshot.summary().selectExpr(f"{step} AS step", "*")
        for step, snapshot in enumerate(snapshots, start=1)
    )
    return functools.reduce(lambda left, right: left.union(right), summaries)


def compare_star_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema before and after applying all corrections, and return the facts that differ."""
    corrected_df = with_features(merge_trip_corrections(spark, data_dir), TIME_SLOT)
    loaded_stars = []
    for snapshot in (
        build_star(read_valid_trips(spark, data_dir)),
        build_star(corrected_df, layout=StarLayout(first_id=1)),
    ):
        report = Report.scratch(spark, "star")
        loaded_stars.append(load.replace_star(snapshot, report.folder, report))
    return diff_stars(*loaded_stars)


def compact_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips as daily files, compact them and return trip and file statistics per month."""
    table = MonthlyTrips(TableFolder.scratch(spark, "monthly-trips"))
    table.append(nan_to_null(read_valid_trips(spark, data_dir)))
    before_df = table.file_totals().toDF("month_start", "files_before", "bytes_before")
    table.compact()
    after_df = table.file_totals().selectExpr("month_start", "files AS files_after")
    totals = named(
        trip_count="count(*)",
        fare_sum="sum(fare_amount)",
        deliveries="count(DISTINCT date(received_at))",
    )
    return (
        table.read()
        .groupBy("month_start")
        .agg(*totals)
        .join(before_df, "month_start")
        .join(after_df, "month_start")
    )


def combine_trip_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three feeds into one star schema and aggregate the loaded facts by source and dimension keys."""
    sources = {
        "gps_trips": read_table(spark, data_dir, "gps_trips"),
        "raw_trips": read_table(spark, data_dir, "raw_trips"),
        "trips": read_table(spark, data_dir, "trips"),
    }
    report = Report.scratch(spark, "star")
    return load.replace_star(
        build_combined_star(sources), report.folder, report
    ).summary("source")


def _create_job(spark: SparkSession, settings: JobSettings) -> Job:
    if work_folder := spark.conf.get(_WORK_FOLDER_KEY, None):
        run_id = f"job-{settings.fingerprint()[:16]}"
        return Job(
            spark,
            dataclasses.replace(settings, work_folder=work_folder),
            run_id,
            replace=True,
        )
    return Job(spark, settings)


def _run_and_resolve_facts(spark: SparkSession, settings: JobSettings) -> DataFrame:
    return (
        _create_job(spark, dataclasses.replace(settings, traceable=True))
        .run()
        .resolved_facts()
    )


def _current_feed_settings(data_dir: str) -> JobSettings:
    return JobSettings(
        TableSource(table_path(data_dir, "trips")), min_rows=0, cleaning=_WITHOUT_BOX
    )
