"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.schema import DROPOFF, PICKUP
from tripmill.sources.tables import SCHEMAS, table_path

MONDAY = datetime(2019, 1, 7, 8)


def make_trip(trip_seq, pickup=MONDAY, minutes=30, **overrides):
    """Build a valid trip with the columns of both typed feeds, then apply ``overrides``."""
    dropoff = (
        pickup + timedelta(minutes=minutes) if pickup and minutes is not None else None
    )
    return {
        "trip_seq": trip_seq,
        "vendorid": 1,
        PICKUP: pickup,
        DROPOFF: dropoff,
        "passenger_count": 1,
        "trip_distance": 5.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 20.0,
        "extra": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 22.5,
        "received_at": (dropoff or MONDAY) + timedelta(minutes=5),
        "pickup_latitude": 40.7,
        "pickup_longitude": -74.0,
        "dropoff_latitude": 40.75,
        "dropoff_longitude": -73.98,
        **overrides,
    }


def make_raw_trip(trip_seq, **overrides):
    """Build a valid trip with all fields except ``trip_seq`` as strings, then apply ``overrides``."""
    return {
        **{name: str(value) for name, value in make_trip(trip_seq).items()},
        "trip_seq": trip_seq,
        **overrides,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. ``schema`` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir, **tables):
    """Write every source table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def column(df, name="trip_seq"):
    return sorted(
        (row[0] for row in df.select(name).collect()), key=_null_safe_sort_key
    )


def collect_sorted_tuples(df, *columns):
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_row_sort_key
    )


def get_file_mtimes(path):
    """Return the modification time of each data file under ``path``, keyed by relative path."""
    return {
        file.relative_to(path): file.stat().st_mtime_ns
        for file in Path(path).rglob("part-*")
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE TABLE {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the schema and rows of the DuckDB result, ignoring row order and float rounding error."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_same_rows(actual, expected):
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def _values_match(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return value == wanted


def _null_safe_sort_key(value):
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _row_sort_key(row):
    return [_null_safe_sort_key(value) for value in row]
