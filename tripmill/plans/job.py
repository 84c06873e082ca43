"""An ingest, clean, transform and load job that can be resumed after an interruption or rerun from scratch."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.errors import RowCountMismatchError, SettingsError
from tripmill.functions.expressions import array, literal, struct
from tripmill.operators.cleaning import (
    find_batches_with_malformed_pickups,
    clean_trips,
    require_columns,
    require_count,
    require_min_rows,
)
from tripmill.operators.features import enrich_trips
from tripmill.operators.joins import join_lookup
from tripmill.operators.keys import DIMENSIONS
from tripmill.operators.parsing import parse_with_inferred_formats
from tripmill.operators.star import FACT_TABLE, Star, build_star
from tripmill.operators.statistics import describe_features, range_aggregates
from tripmill.plans.load import STAR_TABLES, Target, loaded_row_counts, replace_star
from tripmill.plans.settings import JobSettings
from tripmill.schema import TRIP_FIELDS
from tripmill.storage.database import Database, DatabaseSettings
from tripmill.storage.folder import TableFolder
from tripmill.storage.journal import CommitLog
from tripmill.storage.report import Report
from tripmill.storage.workspace import MaterializedDataFrame, get_shared_dir

log = logging.getLogger(__name__)

STAGES = ("raw", "clean", "transformed")

# Callback invoked after each stage is written. If it raises, the run aborts and the stage is not marked complete.
Audit = Callable[[str, MaterializedDataFrame], None]


class Job:
    """A pipeline run with a dedicated folder. Passing an existing ``run_id`` resumes that run.

    With ``replace``, every stage is rerun instead and its previous output is overwritten.

    A stage is complete only once it is recorded in the commit log, after its files are committed
    and have passed validation. The presence of output files alone does not imply completion.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        run_id: str | None = None,
        audit: Audit | None = None,
        replace: bool = False,
    ):
        self.spark = spark
        self.settings = settings
        self.run_id = run_id or f"run-{uuid.uuid4().hex}"
        root = TableFolder(spark, settings.work_folder or get_shared_dir(spark)).path(
            self.run_id
        )
        self.folder = TableFolder(spark, root)
        self.stages = TableFolder(spark, root, settings.stage_format)
        self.target = self._open_target()
        self.report = Report(self.folder)
        self._audit = audit
        self._journal = CommitLog(self.folder, "progress")
        self._progress = self._start(replace)

    def run(self) -> Star:
        """Run the remaining stages in order and return the loaded star schema."""
        if FACT_TABLE in self._progress["finished"]:
            return self._stored_star()
        settings = self.settings
        trips = self.stage("transformed")
        if settings.described_features:
            for row in describe_features(trips, settings.described_features).collect():
                self.report.add(f"statistics_of_{row.feature}", row.asDict())
        order_by = settings.source.order
        star = build_star(
            trips, order_by, settings.layout, order_by if settings.traceable else ()
        )
        loaded_star = replace_star(star, self.target, self.report)
        row_counts = self.report.sections["loaded"]
        if settings.verify:
            self._verify(
                {
                    **row_counts,
                    FACT_TABLE: self._progress["finished"]["transformed"]["row_count"],
                }
            )
        self._finish({name: {"row_count": count} for name, count in row_counts.items()})
        return loaded_star

    def stage(self, name: str) -> DataFrame:
        """Return the output of one of ``STAGES``, running it and its upstream stages unless already complete."""
        if metadata := self._progress["finished"].get(name):
            return self.stages.read(name, StructType.fromJson(metadata["schema"]))
        df = {
            "raw": self._ingest,
            "clean": self._clean,
            "transformed": self._transform,
        }[name]()
        if name != "transformed" and name not in self.settings.stored_stages:
            return require_min_rows(df, self.settings.min_rows) if name == "raw" else df
        output = self.stages.replace(name, df)
        self.report.add(name, {"row_count": output.row_count})
        self.report.publish()
        if name == "raw":
            require_count(output.row_count, self.settings.min_rows)
        if self._audit:
            self._audit(name, output)
        self._finish(
            {name: {"row_count": output.row_count, "schema": df.schema.jsonValue()}}
        )
        return output.frame

    def outputs(self) -> DataFrame:
        """List a completed run's outputs with their step number, row count and the run that wrote them."""
        completed = self._progress["finished"]
        outputs_expr = array(
            struct(
                step=step,
                output_name=literal(name),
                row_count=f"{entry['row_count']}L",
                written_by_run=entry["run"],
            )
            for step, name in enumerate((*STAGES, *STAR_TABLES), start=1)
            if (entry := completed.get(name))
        )
        return self.spark.range(0, 1, 1, 1).selectExpr(f"inline({outputs_expr})")

    def _ingest(self) -> DataFrame:
        raw_df = self.settings.source.read(
            self.spark, self.settings.cleaning.limits, self.report
        )
        return require_columns(
            raw_df, [name for name in TRIP_FIELDS if name != "payment_type"]
        )

    def _clean(self) -> DataFrame:
        raw_df = self.stage("raw")
        config = self.settings.cleaning
        if config.junk_pickup == "refuse_batch":
            batch_key = self.settings.source.order[0]
            rejected = self.report.itemize(
                "refused_batches",
                find_batches_with_malformed_pickups(raw_df, batch_key, config),
            )
            raw_df = join_lookup(raw_df, rejected, [batch_key], "anti")
        return clean_trips(raw_df, config, self.report)

    def _transform(self) -> DataFrame:
        clean_df = self.stage("clean")
        config = self.settings.cleaning
        if config.uniform_times:
            clean_df, formats = parse_with_inferred_formats(
                clean_df, self.settings.source.order, config.time_forms
            )
            self.report.add("time_forms", formats)
        trips = enrich_trips(clean_df, config, self.report)
        return self.report.watch("features", trips, **range_aggregates())

    def _verify(self, expected_counts: dict[str, int]) -> None:
        actual_counts = dict(loaded_row_counts(self.target).collect())
        self.report.add("read_back", actual_counts)
        self.report.publish()
        if actual_counts != expected_counts:
            raise RowCountMismatchError(
                f"the target holds {actual_counts} rows, but {expected_counts} were loaded"
            )

    def _open_target(self) -> Target:
        target = self.settings.target
        if isinstance(target, DatabaseSettings):
            return Database(self.spark, target)
        return TableFolder(self.spark, target) if target else self.folder

    def _stored_star(self) -> Star:
        completed = self._progress["finished"]
        dimensions = {
            dimension: MaterializedDataFrame(
                self.target.read(dimension.table),
                completed[dimension.table]["row_count"],
            )
            for dimension in DIMENSIONS
        }
        return Star(dimensions, self.target.read(FACT_TABLE))

    def _start(self, replace: bool) -> dict:
        initial_state = {"settings": self.settings.fingerprint(), "finished": {}}
        progress = {
            "runs": 0,
            **initial_state,
            **(self._journal.latest() or {}),
            **(initial_state if replace else {}),
        }
        if progress["settings"] != initial_state["settings"]:
            raise SettingsError(
                f"{self.run_id} was started with other settings and cannot be resumed"
            )
        if progress["finished"]:
            self.report.sections = progress["report"]
        progress["runs"] += 1
        self._journal.record(progress)
        log.info(
            "starting %s in %s; finished so far: %s",
            self.run_id,
            self.folder.root,
            list(progress["finished"]),
        )
        return progress

    def _finish(self, outputs: dict[str, dict]) -> None:
        for name, metadata in outputs.items():
            self._progress["finished"][name] = {
                "run": self._progress["runs"],
                **metadata,
            }
        self._journal.record({**self._progress, "report": self.report.sections})
