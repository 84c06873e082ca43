"""Schemas and readers for a data directory's tables, each stored as a ``<name>.parquet`` file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.features import filter_valid_trips
from tripmill.operators.keys import PAYMENT, TIME, Dimension
from tripmill.schema import COORDINATES, DROPOFF, FIELD_TYPES, PICKUP, TRIP_FIELDS


def _build_schema_ddl(fields: Sequence[str], type_override: str | None = None) -> str:
    return ", ".join(f"{name} {type_override or FIELD_TYPES[name]}" for name in fields)


SCHEMAS = {
    "trips": (
        f"trip_seq bigint, vendorid bigint, {PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz,"
        " passenger_count int, trip_distance double, ratecodeid int, store_and_fwd_flag string,"
        " pulocationid bigint, dolocationid bigint, payment_type int, fare_amount double,"
        " extra double, tip_amount double, tolls_amount double, total_amount double,"
        " received_at timestamp_ntz"
    ),
    "gps_trips": f"trip_seq bigint, {_build_schema_ddl(TRIP_FIELDS + COORDINATES)}",
    "raw_trips": f"trip_seq bigint, {_build_schema_ddl(TRIP_FIELDS + COORDINATES, 'string')}, remark string",
    "feed_pages": "page_no bigint, attempt int, http_status int, body string",
    "export_files": "file_id bigint, file_name string, body string",
    "trip_corrections": (
        "correction_id bigint, trip_seq bigint, issued_at timestamp_ntz, is_void boolean,"
        f" {_build_schema_ddl(TRIP_FIELDS)}"
    ),
    "taxi_zones": (
        "location_id bigint, district string, zone_name string,"
        " outline array<struct<latitude: double, longitude: double>>"
    ),
    "known_time_slots": "time_id bigint, pickup_hour int, pickup_day_of_week int, is_weekend boolean",
    "known_payment_types": "payment_id bigint, payment_type int",
}
_TEXT_TABLES = ("raw_trips", "feed_pages", "export_files")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the schema of table ``name``, repartitioning text tables for parsing if needed."""
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return spread(df, df.columns[0]) if name in _TEXT_TABLES else df


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid trips of the current feed, with their derived features."""
    return filter_valid_trips(read_table(spark, data_dir, "trips"))


def read_valid_gps_trips(
    spark: SparkSession, data_dir: str, *points: Sequence[str]
) -> DataFrame:
    """Read the valid GPS trips whose ``points`` are within the city's bounding box."""
    return filter_valid_trips(read_table(spark, data_dir, "gps_trips"), points=points)


def read_existing_dimensions(
    spark: SparkSession, data_dir: str
) -> dict[Dimension, DataFrame]:
    """Read the time and payment dimensions written by a previous warehouse load."""
    return {
        TIME: read_table(spark, data_dir, "known_time_slots"),
        PAYMENT: read_table(spark, data_dir, "known_payment_types"),
    }


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer partitions than cores.

    Large sources already have at least one split per core and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
