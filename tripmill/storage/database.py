"""Read and write SQL database tables over JDBC."""

import functools
import tempfile
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tripmill.errors import RowCountMismatchError, SettingsError
from tripmill.functions.expressions import quoted
from tripmill.session import is_local
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_SESSION_PREFIX = "spark.tripmill.database."
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC URL, credentials and write settings. ``options`` are passed to Spark's JDBC source unchanged."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    batch_size: int = 1000
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(
        cls, spark: SparkSession, embedded_name: str = "star"
    ) -> "DatabaseSettings":
        """Read ``spark.tripmill.database.url``, ``.user`` and ``.password``.

        A local session without an address gets the embedded database of that name, which only this
        process sees.
        """
        url, user, password = (
            spark.conf.get(_SESSION_PREFIX + key, None)
            for key in ("url", "user", "password")
        )
        if url is None and not is_local(spark):
            raise SettingsError(
                f"set {_SESSION_PREFIX}url to a database that all executors can reach"
            )
        return cls(url or embedded_url(spark, embedded_name), user, password)


class Database:
    """A JDBC load target with the same ``replace``, ``read`` and ``count`` interface as ``TableFolder``."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self.spark = spark
        self.settings = settings

    def replace(self, name: str, rows: DataFrame) -> MaterializedDataFrame:
        """Drop, recreate and load the table using batched inserts over a bounded number of connections.

        The whole cluster first checkpoints the rows to shared storage, so the few tasks that hold
        connections only copy data. If an executor is lost just after committing, the task retry inserts
        duplicates, so the row count is verified and the table is rewritten on a mismatch.
        """
        column = _find_partition_column(rows)
        staged = checkpoint(
            rows,
            **(
                {agg: f"{agg}({quoted(column)})" for agg in ("min", "max")}
                if column
                else {}
            ),
        )
        write_options = {
            "batchsize": self.settings.batch_size,
            "numPartitions": self.settings.connections,
        }
        writer = staged.frame.write.format("jdbc").options(
            **self._connection(), **write_options, dbtable=name
        )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer.save(mode="overwrite")
            actual_count = self.count(name).first().row_count
            if actual_count == staged.row_count:
                return MaterializedDataFrame(
                    self._in_ranges(
                        name,
                        column,
                        staged.figures.get("min"),
                        staged.figures.get("max"),
                    ),
                    actual_count,
                )
        raise RowCountMismatchError(
            f"{name} holds {actual_count} rows, but {staged.row_count} were written"
        )

    def read(self, name: str) -> DataFrame:
        """Read the table in parallel, range-partitioned on its first int or bigint column if it has one."""
        unpartitioned_df = self._reader().option("dbtable", name).load()
        column = _find_partition_column(unpartitioned_df)
        if column is None:
            return unpartitioned_df
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.settings.url
        )
        identifier = dialect.quoteIdentifier(column)
        bounds = self._query(
            f"SELECT MIN({identifier}) AS low, MAX({identifier}) AS high FROM {name}"
        ).first()
        return self._in_ranges(name, column, *bounds)

    def count(self, name: str) -> DataFrame:
        """Return the table's ``row_count``, pushing the count down to the database."""
        return self._query(f"SELECT COUNT(*) AS n FROM {name}").selectExpr(
            "CAST(n AS BIGINT) AS row_count"
        )

    def _in_ranges(
        self, name: str, column: str | None, lower: int | None, upper: int | None
    ) -> DataFrame:
        reader = self._reader().option("dbtable", name)
        if lower == upper:
            return reader.load()
        num_partitions = min(self.settings.connections, upper - lower)
        return reader.options(
            partitionColumn=column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=num_partitions,
        ).load()

    def _query(self, sql: str) -> DataFrame:
        return self._reader().option("query", sql).load()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._connection())

    def _connection(self) -> dict[str, str]:
        settings = self.settings
        connection_options = {
            "url": settings.url,
            "user": settings.user,
            "password": settings.password,
        }
        return {
            **settings.options,
            **{key: value for key, value in connection_options.items() if value},
        }


def embedded_url(spark: SparkSession, name: str) -> str:
    """Return the JDBC URL of an embedded Derby database for local trial runs. It opens no port."""
    derby_home = _get_derby_home().name
    properties = {
        "derby.stream.error.file": f"{derby_home}/derby.log",
        # Use table-level locking. Otherwise each writer would hold an in-memory lock for every row.
        "derby.storage.rowLocking": "false",
        "derby.locks.waitTimeout": "3600",
    }
    for key, value in properties.items():
        spark._jvm.System.getProperties().putIfAbsent(key, value)
    return f"jdbc:derby:{derby_home}/{name};create=true"


def _find_partition_column(rows: DataFrame) -> str | None:
    return next(
        (column for column, data_type in rows.dtypes if data_type in ("int", "bigint")),
        None,
    )


@functools.cache
def _get_derby_home() -> tempfile.TemporaryDirectory:
    """Return Derby's temporary directory, created once per process and removed on exit."""
    return tempfile.TemporaryDirectory(
        prefix="tripmill-database-", ignore_cleanup_errors=True
    )
