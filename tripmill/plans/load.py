"""The load stage: overwrite the three star schema tables in a folder or a database."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.functions.expressions import literal
from tripmill.operators.keys import DIMENSIONS
from tripmill.operators.star import FACT_TABLE, Star
from tripmill.storage.database import Database
from tripmill.storage.folder import TableFolder
from tripmill.storage.report import Report

Target = TableFolder | Database

STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE)


def replace_star(star: Star, target: Target, report: Report) -> Star:
    """Overwrite the dimensions and then the fact table, report their row counts and return the loaded tables."""
    dimensions = {
        dimension: target.replace(dimension.table, table.frame)
        for dimension, table in star.dimensions.items()
    }
    facts = target.replace(FACT_TABLE, star.facts)
    counts = {
        dimension.table: table.row_count for dimension, table in dimensions.items()
    }
    report.add("loaded", {**counts, FACT_TABLE: facts.row_count})
    report.publish()
    return Star(dimensions, facts.frame)


def loaded_row_counts(target: Target, tables: Sequence[str] = STAR_TABLES) -> DataFrame:
    """Return each table's ``row_count``, read back from the target."""
    counts = (
        target.count(name).selectExpr(f"{literal(name)} AS table_name", "row_count")
        for name in tables
    )
    return functools.reduce(lambda left, right: left.union(right), counts)
