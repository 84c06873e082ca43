"""A fact table partitioned by pickup date and updated incrementally with late-arriving trips."""

from pyspark.sql import DataFrame

from tripmill.functions.clock import to_date
from tripmill.functions.expressions import named
from tripmill.operators.star import FACT_TABLE, MEMBER_COLUMNS
from tripmill.schema import MEASURES, PICKUP
from tripmill.storage.folder import TableFolder

_PARTITION_COLUMN = "pickup_date"


def add_trips(folder: TableFolder, trips: DataFrame, load_no: int) -> int:
    """Append valid trips not already in the table, tagged with ``load_no``, and return the number added.

    Only the ``trip_seq`` column of the affected partitions is read, and only those partitions get
    new files. Existing files are never rewritten, so an interrupted load can be safely retried.
    """
    facts = trips.selectExpr(
        "trip_seq",
        f"{load_no} AS load_no",
        *MEASURES,
        *MEMBER_COLUMNS,
        f"{to_date(PICKUP)} AS {_PARTITION_COLUMN}",
    )
    if folder.exists(FACT_TABLE):
        facts = facts.join(
            folder.read_partitions(FACT_TABLE, facts, _PARTITION_COLUMN),
            "trip_seq",
            "anti",
        )
    # Rebalance to minimize files per partition and split partitions that are too large for one task.
    return folder.append(
        FACT_TABLE, facts.hint("rebalance", _PARTITION_COLUMN), _PARTITION_COLUMN
    )


def summarize_partitions(folder: TableFolder, load_no: int) -> DataFrame:
    """Return each partition's trip and fare totals, and whether loads from ``load_no`` on created or updated it."""
    facts = folder.read(
        FACT_TABLE, f"load_no int, fare_amount double, {_PARTITION_COLUMN} date"
    )
    agg_exprs = named(
        trips_before=f"count_if(load_no < {load_no})",
        trip_count="count(*)",
        fare_sum="sum(fare_amount)",
    )
    state_expr = "CASE trips_before WHEN 0 THEN 'new' WHEN trip_count THEN 'untouched' ELSE 'updated' END"
    return (
        facts.groupBy(_PARTITION_COLUMN)
        .agg(*agg_exprs)
        .selectExpr("*", f"{state_expr} AS day_state")
    )
