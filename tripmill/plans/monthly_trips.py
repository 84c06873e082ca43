"""A trip table partitioned by pickup month, with daily appends and small-file compaction."""

import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.errors import RowCountMismatchError, SettingsError
from tripmill.functions.clock import to_date, month_start
from tripmill.schema import PICKUP
from tripmill.storage.folder import TableFolder
from tripmill.storage.journal import CommitLog

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "month_start"


class MonthPart(NamedTuple):
    """Metadata for the files that a single write added to one month partition."""

    name: str
    month: str
    files: int
    size: int


class MonthlyTrips:
    """A table whose month partitions consist of immutable parts tracked in a commit log.

    Compaction swaps in new parts with a single commit, so an interruption cannot lose or duplicate trips.
    """

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self._journal = CommitLog(folder, "trips_journal")

    def append(self, trips: DataFrame) -> None:
        """Append valid trips, writing separate files for each received date."""
        df = _with_month(trips).selectExpr(
            "*", f"{to_date('received_at')} AS received_on"
        )
        new_parts = self._write(
            df.hint("rebalance", _PARTITION_COLUMN, "received_on"),
            [_PARTITION_COLUMN, "received_on"],
        )
        self._journal.record(
            {"schema": trips.schema.jsonValue(), "parts": [*self._parts(), *new_parts]}
        )

    def compact(self, target_bytes: int = 128 << 20) -> None:
        """Rewrite each month that has too many files into ``ceil(size / target_bytes)`` files.

        Replaced files are deleted only if this run wrote them, through the same folder instance. Older files
        may still have readers, so the commit log lists them as ``retired`` for a retention policy to clean up.
        """
        target_files = {
            month: math.ceil(size / target_bytes)
            for month, (_, size) in self._totals().items()
        }
        to_compact = {
            month: target_files[month]
            for month, (files, _) in self._totals().items()
            if files > target_files[month]
        }
        if not to_compact:
            return
        state = self._journal.latest()
        parts = self._parts()
        old_parts = [part for part in parts if part.month in to_compact]
        df = self._read(old_parts)
        new_parts = self._write(
            _repartition_by_month(df, to_compact), [_PARTITION_COLUMN]
        )
        if (actual_count := self._read(new_parts).count()) != (
            expected_count := df.count()
        ):
            raise RowCountMismatchError(
                f"the compacted files hold {actual_count} trips, not {expected_count}"
            )
        unchanged = [part for part in parts if part.month not in to_compact]
        self._journal.record(
            {
                **state,
                "parts": [*unchanged, *new_parts],
                "retired": [part.name for part in old_parts],
            }
        )
        retained = [
            part.name for part in old_parts if not self.folder.discard_own(part.name)
        ]
        log.info(
            "compacted %d months; %d parts of earlier runs are retired but not removed",
            len(to_compact),
            len(retained),
        )

    def read(self) -> DataFrame:
        """Read all trips, including the ``month_start`` partition column."""
        return self._read(self._parts())

    def file_totals(self) -> DataFrame:
        """Return the current file count (``files``) and total size (``bytes``) for each ``month_start``."""
        totals = [(month, *stats) for month, stats in self._totals().items()]
        totals_df = self.folder.spark.createDataFrame(
            totals, "month string, files bigint, bytes bigint"
        )
        return totals_df.selectExpr(
            f"date(month) AS {_PARTITION_COLUMN}", "files", "bytes"
        )

    def _parts(self) -> list[MonthPart]:
        return [
            MonthPart(*part) for part in (self._journal.latest() or {}).get("parts", [])
        ]

    def _totals(self) -> dict[str, tuple[int, int]]:
        totals = defaultdict(lambda: (0, 0))
        for _, month, num_files, size in self._parts():
            totals[month] = (totals[month][0] + num_files, totals[month][1] + size)
        return totals

    def _read(self, parts: Iterable[MonthPart]) -> DataFrame:
        if (state := self._journal.latest()) is None:
            raise SettingsError(f"no trips have been stored in {self.folder.root}")
        reader = self.folder.spark.read.schema(
            StructType.fromJson(state["schema"])
        ).option("recursiveFileLookup", True)
        return _with_month(
            reader.parquet(*(self.folder.path(part.name) for part in parts))
        )

    def _write(self, rows: DataFrame, partition_by: list[str]) -> list[MonthPart]:
        name = f"trips-{uuid.uuid4().hex}"
        if not self.folder.append(name, rows, partition_by):
            return []
        files = self.folder.spark.read.load(
            self.folder.path(name), "binaryFile", recursiveFileLookup=True
        )
        month = F.regexp_extract("path", f".*/{_PARTITION_COLUMN}=([^/]+)/", 1)
        totals = files.groupBy(month).agg(F.count("*"), F.sum("length")).collect()
        return [
            MonthPart(f"{name}/{_PARTITION_COLUMN}={row[0]}", *row) for row in totals
        ]


def _with_month(trips: DataFrame) -> DataFrame:
    return trips.selectExpr("*", f"{month_start(PICKUP)} AS {_PARTITION_COLUMN}")


def _repartition_by_month(rows: DataFrame, files_by_month: dict[str, int]) -> DataFrame:
    """Hash-partition each month's trips evenly across a dedicated range of partition ids."""
    num_partitions, map_entries = 0, []
    for month, num_files in files_by_month.items():
        map_entries.append(
            f"DATE '{month}', struct({num_partitions} AS first, {num_files} AS files)"
        )
        num_partitions += num_files
    id_range = f"map({', '.join(map_entries)})[{_PARTITION_COLUMN}]"
    return rows.repartitionById(
        num_partitions,
        F.expr(f"int({id_range}.first + pmod(xxhash64(trip_seq), {id_range}.files))"),
    )
