"""A partitioned table with copy-on-write partition overwrites."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmill.functions.expressions import with_columns
from tripmill.storage.folder import TableFolder
from tripmill.storage.journal import CommitLog

_PARTITION_COLUMN = "partition_name"


class PartitionedTable:
    """A table that writes whole partitions to a new directory, then records their paths in a commit log.

    Readers see the previous snapshot until the commit. ``partition`` is a SQL expression for a row's
    partition name, which may contain only letters, digits and hyphens. Replaced files are deleted only
    if they were written by the same run.
    """

    def __init__(
        self, folder: TableFolder, name: str, schema: StructType, partition: str
    ):
        self.folder = folder
        self.name = name
        self.schema = schema
        self.partition = partition
        self._journal = CommitLog(folder, f"{name}_journal")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        paths = (
            path
            for name, path in self._places().items()
            if partitions is None or name in partitions
        )
        return self.folder.read_parts(list(paths), self.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        old_paths = self._places()
        commit_dir = f"{self.name}/{uuid.uuid4().hex}"
        partitioned_df = with_columns(df, {_PARTITION_COLUMN: self.partition}).hint(
            "rebalance", _PARTITION_COLUMN
        )
        self.folder.replace(commit_dir, partitioned_df, _PARTITION_COLUMN)
        new_paths = {
            subdir.partition("=")[2]: f"{commit_dir}/{subdir}"
            for subdir in self.folder.names_in(commit_dir)
        }
        self._journal.record(old_paths | new_paths)
        for name in old_paths.keys() & new_paths.keys():
            self.folder.discard_own(old_paths[name])

    def _places(self) -> dict[str, str]:
        return self._journal.latest() or {}
