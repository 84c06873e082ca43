"""An append-only table whose commit log tracks the active segments."""

import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmill.errors import SettingsError
from tripmill.storage.folder import TableFolder
from tripmill.storage.journal import CommitLog
from tripmill.storage.workspace import MaterializedDataFrame


class Segment(NamedTuple):
    """A subdirectory of immutable data files."""

    name: str
    row_count: int


class SegmentedTable:
    """A table where each write creates a segment, then commits the updated segment list.

    Readers see the previous snapshot until the commit, so an interrupted write never loses or duplicates rows.
    """

    def __init__(self, folder: TableFolder, name: str):
        self.folder = folder
        self.name = name
        self._journal = CommitLog(folder, f"{name}_journal")

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first."""
        snapshot = self._journal.latest()
        if snapshot is None:
            raise SettingsError(
                f"no table {self.name} has been created in {self.folder.root}"
            )
        return [Segment(*segment) for segment in snapshot["segments"]]

    def read(self, segments: Sequence[Segment]) -> MaterializedDataFrame:
        """Read the given segments."""
        reader = self.folder.spark.read.schema(
            StructType.fromJson(self._journal.latest()["schema"])
        )
        df = reader.parquet(*(self.folder.path(segment.name) for segment in segments))
        return MaterializedDataFrame(df, sum(segment.row_count for segment in segments))

    def write(self, df: DataFrame, after: Collection[Segment] = ()) -> None:
        """Write ``df`` as a new segment and commit ``after`` plus that segment as the table's contents."""
        name = f"{self.name}/{uuid.uuid4().hex}"
        segment = Segment(name, self.folder.append(name, df))
        self._journal.record(
            {"schema": df.schema.jsonValue(), "segments": [*after, segment]}
        )
