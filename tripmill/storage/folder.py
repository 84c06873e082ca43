"""File-based table storage on any file system that Spark can write to."""

import itertools
import json
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.errors import SettingsError, require_choice
from tripmill.functions.expressions import literal
from tripmill.operators.joins import join_lookup
from tripmill.storage.workspace import (
    MaterializedDataFrame,
    checkpoint,
    new_scratch_path,
    observe,
)

# These options let any string round-trip through CSV and keep timestamps at microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": 1_000_000,
}
FORMAT_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}

_TABLE_NAME_PATTERN = re.compile(r"\w[\w.=-]*(/\w[\w.=-]*)*")
_MAX_LISTED_PARTITIONS = 1000


class TableFolder:
    """Named tables and small JSON metadata files under one root directory.

    A write affects only the target table's subdirectory, never the root or its other contents.
    Tables get an ownership marker on creation, and externally created subdirectories are never overwritten.
    Overwriting a table from a previous run archives it under ``_replaced`` instead of deleting it.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        require_choice("file_format", file_format, FORMAT_OPTIONS)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.file_format = file_format
        self._made_here: set[str] = set()

    @classmethod
    def scratch(
        cls, spark: SparkSession, purpose: str, file_format: str = "parquet"
    ) -> "TableFolder":
        """Return a new, empty scratch folder in the cluster's shared storage."""
        return cls(spark, new_scratch_path(spark, purpose), file_format)

    def path(self, name: str) -> str:
        """Validate a table or file name and return its path."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise SettingsError(f"{name!r} does not name a table inside {self.root}")
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, for non-Spark readers and writers."""
        fs, path = self._locate(name)
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the path exists, even if its write is incomplete."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def names_in(self, name: str) -> list[str]:
        """List a subdirectory's non-hidden entries in sorted order. The list is empty if it does not exist."""
        fs, path = self._locate(name)
        entries = (
            (status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else ()
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def is_committed(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return self.exists(f"{name}/_SUCCESS")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. ``schema`` is required for CSV tables and tables that may have no files."""
        options = FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(
            self.path(name), self.file_format, schema, **options
        )

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name, schema)
            if self.exists(name)
            else self.read_parts([], schema)
        )

    def read_parts(self, names: Sequence[str], schema: StructType) -> DataFrame:
        """Read zero or more subdirectories with the same schema into one DataFrame."""
        if names:
            options = FORMAT_OPTIONS[self.file_format]
            return self.spark.read.load(
                list(map(self.path, names)), self.file_format, schema, **options
            )
        return (
            self.spark.range(0)
            .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
            .limit(0)
        )

    def count(self, name: str) -> DataFrame:
        """Return the stored table's ``row_count``."""
        return self.read(name).selectExpr("count(*) AS row_count")

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> MaterializedDataFrame:
        """Overwrite the table with ``rows``."""
        self._claim(name, replacing=True)
        if not self._is_own(name):
            self._keep_earlier(name)
            self._made_here.add(name)
        row_count = self._write(
            name, rows, "overwrite", partition_by, partitionOverwriteMode="static"
        )
        return MaterializedDataFrame(self.read(name, rows.schema), row_count)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | Sequence[str] | None = None,
    ) -> int:
        """Append ``rows`` as new files and return the number of rows written."""
        self._claim(name, replacing=False)
        return self._write(name, rows, "append", partition_by)

    def read_partitions(
        self, name: str, reference_df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Read the partitions whose values occur in ``reference_df``, which must have the table's schema.

        Null is treated as a regular partition value. Up to 1,000 values are listed in a filter for partition
        pruning. Above that, the partitions are selected with a semi join.
        """
        if not self.exists(name):
            return reference_df.limit(0)
        table_df = self.read(name, reference_df.schema)
        partitions_df = reference_df.select(partition_by).distinct()
        values = [
            value
            for (value,) in partitions_df.selectExpr(f"string({partition_by})").take(
                _MAX_LISTED_PARTITIONS + 1
            )
        ]
        if len(values) > _MAX_LISTED_PARTITIONS:
            return join_lookup(
                table_df, checkpoint(partitions_df), [partition_by], "semi"
            )
        data_type = reference_df.schema[partition_by].dataType.simpleString()
        in_list = ", ".join(
            f"CAST({literal(value)} AS {data_type})"
            for value in values
            if value is not None
        )
        partition_filter = f"{partition_by} IN ({in_list or 'NULL'})"
        return table_df.filter(
            f"{partition_filter} OR {partition_by} IS NULL"
            if None in values
            else partition_filter
        )

    def discard_own(self, name: str) -> bool:
        """Delete a table, or part of one, only if this instance created it. Return whether it was deleted."""
        fs, path = self._locate(name)
        return self._is_own(name) and fs.delete(path, True)

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file alongside the tables."""
        fs, path = self._locate(name)
        stream = fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, name: str, content: dict[str, Any]) -> None:
        """Write a small JSON metadata file alongside the tables."""
        self.write_file(
            f"{name}.json", json.dumps(content, indent=2, default=str).encode()
        )

    def read_note(self, name: str) -> dict[str, Any] | None:
        """Read a JSON metadata file, or return ``None`` if it is missing or partially written."""
        fs, path = self._locate(f"{name}.json")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def _write(
        self,
        name: str,
        rows: DataFrame,
        mode: str,
        partition_by: str | Sequence[str] | None,
        **options: str,
    ) -> int:
        observed_df, observation = observe(rows, row_count="count(*)")
        writer = observed_df.write.options(
            **FORMAT_OPTIONS[self.file_format], **options
        )
        writer.save(self.path(name), self.file_format, mode, partition_by)
        return observation.get["row_count"]

    def _claim(self, name: str, replacing: bool) -> None:
        table = name.split("/")[0]
        fs, marker_path = self._locate(f"_created/{table}")
        if not self.exists(table):
            fs.mkdirs(marker_path)
            self._made_here.add(table)
        elif replacing and self.exists(name) and not fs.exists(marker_path):
            raise SettingsError(
                f"{self.path(name)} was not created by tripmill, so it will not be replaced"
            )

    def _is_own(self, name: str) -> bool:
        return not self._made_here.isdisjoint(
            itertools.accumulate(name.split("/"), "{}/{}".format)
        )

    def _keep_earlier(self, name: str) -> None:
        fs, path = self._locate(name)
        _, archive_path = self._locate(f"_replaced/{name}-{uuid.uuid4().hex}")
        if fs.exists(path) and not (
            fs.mkdirs(archive_path.getParent()) and fs.rename(path, archive_path)
        ):
            raise OSError(f"could not put {self.path(name)} aside")

    def _locate(self, name: str) -> tuple[Any, Any]:
        """Return the Hadoop FileSystem and Path for a name via the JVM, since PySpark has no API for them."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
