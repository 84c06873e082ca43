"""A versioned star schema whose three tables are published and rolled back atomically."""

import uuid
from collections.abc import Callable

from tripmill.errors import RowCountMismatchError, SettingsError
from tripmill.operators.joins import join_lookup
from tripmill.operators.keys import DIMENSIONS
from tripmill.operators.star import FACT_TABLE, Star
from tripmill.storage.folder import TableFolder
from tripmill.storage.journal import CommitLog
from tripmill.storage.workspace import MaterializedDataFrame


class VersionedStar:
    """Writes each load to its own folder, validates it and publishes it with a single commit log entry.

    Published files are immutable, so readers get snapshot isolation during concurrent loads, aborted or
    rejected loads are never visible, and a rollback is just another commit.
    """

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self._journal = CommitLog(folder, "published")

    def publish(
        self, star: Star, on_table_written: Callable[[str], None] | None = None
    ) -> None:
        """Write, validate and publish a star schema whose surrogate keys are already assigned.

        ``on_table_written`` is called with each table's name and may raise to abort the load.
        """
        version = {"name": f"version-{uuid.uuid4().hex}", "row_counts": {}}
        dimension_dfs = {
            dimension.table: table.frame for dimension, table in star.dimensions.items()
        }
        for name, df in {**dimension_dfs, FACT_TABLE: star.facts}.items():
            version["row_counts"][name] = self.folder.append(
                f"{version['name']}/{name}", df
            )
            if on_table_written:
                on_table_written(name)
        _validate_integrity(self._read(version), version["row_counts"][FACT_TABLE])
        self._journal.record({"versions": [*self._versions(), version]})

    def current(self) -> Star:
        """Return a consistent snapshot of the current version, unaffected by later commits."""
        if not (versions := self._versions()):
            raise SettingsError(f"no star has been published in {self.folder.root}")
        return self._read(versions[-1])

    def roll_back(self) -> None:
        """Restore the version published before the current one."""
        if len(versions := self._versions()) < 2:
            raise SettingsError(
                f"{self.folder.root} has no earlier version to roll back to"
            )
        self._journal.record({"versions": versions[:-1]})

    def _versions(self) -> list[dict]:
        return (self._journal.latest() or {}).get("versions", [])

    def _read(self, version: dict) -> Star:
        def read_table(name: str) -> MaterializedDataFrame:
            return MaterializedDataFrame(
                self.folder.read(f"{version['name']}/{name}"),
                version["row_counts"][name],
            )

        return Star(
            {dimension: read_table(dimension.table) for dimension in DIMENSIONS},
            read_table(FACT_TABLE).frame,
        )


def _validate_integrity(star: Star, expected_fact_count: int) -> None:
    """Raise on duplicate or null dimension ids, orphaned foreign keys, or row count mismatches."""
    facts, errors = star.facts, []
    for dimension, table in star.dimensions.items():
        ids = MaterializedDataFrame(
            table.frame.selectExpr(
                dimension.id, f"true AS has_{dimension.id}"
            ).distinct(),
            table.row_count,
        )
        facts = join_lookup(facts, ids, [dimension.id], "left")
        row_count, distinct_count = table.frame.selectExpr(
            "count(*)", f"count(DISTINCT {dimension.id})"
        ).first()
        if row_count != table.row_count:
            errors.append(
                f"{dimension.table} holds {row_count} rows, not {table.row_count}"
            )
        if distinct_count != row_count:
            errors.append(f"{dimension.table} has repeated or missing ids")
    is_orphan = " OR ".join(
        f"has_{dimension.id} IS NULL" for dimension in star.dimensions
    )
    row_count, orphan_count = facts.selectExpr(
        "count(*)", f"count_if({is_orphan})"
    ).first()
    if row_count != expected_fact_count:
        errors.append(f"{FACT_TABLE} holds {row_count} rows, not {expected_fact_count}")
    if orphan_count:
        errors.append(f"{orphan_count} facts have an id that no dimension lists")
    if errors:
        raise RowCountMismatchError(f"the version is refused: {'; '.join(errors)}")
