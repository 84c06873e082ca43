"""Run reporting: metrics are logged and saved as JSON, and detailed findings are written to tables."""

import logging
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from tripmill.storage.folder import TableFolder
from tripmill.storage.workspace import MaterializedDataFrame, observe

log = logging.getLogger("tripmill")


class Report:
    """Collects a run's metrics by section, without extra scans of the trip data."""

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self.sections: dict[str, dict[str, Any]] = {}
        self._watched: dict[str, Observation] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Report":
        """Create a report in a new scratch folder under the cluster's shared directory."""
        return cls(TableFolder.scratch(spark, prefix))

    def add(
        self, section: str, metrics: dict[str, Any], level: int = logging.INFO
    ) -> None:
        """Record and log precomputed metrics."""
        self.sections[section] = metrics
        log.log(
            level, "%s: %s", section, ", ".join(f"{k}={v}" for k, v in metrics.items())
        )

    def watch(self, section: str, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Attach ``aggregates`` as observed metrics. Write the returned DataFrame before calling ``publish``."""
        observed_df, self._watched[section] = observe(rows, **aggregates)
        return observed_df

    def itemize(self, section: str, findings_df: DataFrame) -> MaterializedDataFrame:
        """Write any number of findings, such as rejected files, to a table and warn if it is not empty."""
        materialized = self.folder.replace(section, findings_df)
        metrics = {
            "count": materialized.row_count,
            "listed_in": self.folder.path(section),
        }
        self.add(
            section,
            metrics,
            logging.WARNING if materialized.row_count else logging.INFO,
        )
        return materialized

    def publish(self) -> dict[str, dict[str, Any]]:
        """Collect the observed metrics and write all sections to ``report.json``."""
        for section, observation in self._watched.items():
            self.add(section, observation.get)
        self._watched.clear()
        self.folder.write_note("report", self.sections)
        return self.sections

    def store(self, name: str, rows: DataFrame) -> MaterializedDataFrame:
        """Overwrite a table in the report's folder, record its row count and publish the report."""
        materialized = self.folder.replace(name, rows)
        self.add(name, {"row_count": materialized.row_count})
        self.publish()
        return materialized
