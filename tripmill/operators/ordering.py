"""Row numbers and running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.functions.expressions import (
    named,
    over,
    quoted,
    sum_preceding,
    with_columns,
)
from tripmill.operators.joins import join_lookup
from tripmill.session import get_max_task_rows
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint


def with_exclusive_running_sum(
    source: MaterializedDataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` as the sum of ``value_expr`` over the preceding rows with the same ``keys``.

    A window processes each group in a single task, so a plain window is used only if all rows fit in one.
    Otherwise the rows are range-partitioned into evenly sized blocks. Each block's running sum is
    computed independently and then offset by the total of the preceding blocks.
    """
    if source.row_count <= get_max_task_rows(source.frame.sparkSession):
        return with_columns(
            source.frame, {output_col: sum_preceding(value_expr, keys, order_by)}
        )
    # Range boundaries are sampled, so checkpoint the blocks to keep them consistent across both uses.
    ranged_df = source.frame.repartitionByRange(*keys, *order_by).selectExpr(
        "*", "spark_partition_id() AS _block"
    )
    blocks = checkpoint(ranged_df, blocks="coalesce(max(_block), 0) + 1")
    block_keys = [*keys, "_block"]
    block_offsets = checkpoint(
        blocks.frame.groupBy(*block_keys)
        .agg(*named(_total=f"sum({value_expr})"))
        .selectExpr(
            *block_keys, f"{sum_preceding('_total', keys, ['_block'])} AS _carried"
        )
        .filter("_carried <> 0")
    )
    partitioned_df = blocks.frame.repartitionById(blocks.figures["blocks"], "_block")
    local_sums_df = with_columns(
        partitioned_df, {output_col: sum_preceding(value_expr, block_keys, order_by)}
    )
    total_expr = f"{quoted(output_col)} + coalesce(_carried, 0)"
    joined_df = join_lookup(
        local_sums_df, block_offsets, block_keys, "left", may_be_hot=False
    )
    return with_columns(joined_df, {output_col: total_expr}).drop("_block", "_carried")


def with_row_number(
    source: MaterializedDataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add ``output_col`` as consecutive row numbers from ``start`` within each group, sorted by ``order_by``."""
    numbered_df = with_exclusive_running_sum(source, keys, order_by, "1", output_col)
    return with_columns(numbered_df, {output_col: f"{quoted(output_col)} + {start}"})


def first_rows(df: DataFrame, limit: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a 1-based ``row_no`` column."""
    row_number_expr = f"CAST(row_number() {over([], order_by)} AS BIGINT) AS row_no"
    return df.orderBy(*order_by).limit(limit).selectExpr(row_number_expr, "*")
