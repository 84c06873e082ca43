"""Audit a star schema against the dimension tables or full star schema of another run."""

from pyspark.sql import DataFrame

from tripmill.functions.expressions import literal, named
from tripmill.operators.keys import Dimension
from tripmill.operators.star import MEMBER_COLUMNS, Star
from tripmill.schema import MEASURES


def audit_keys(
    fact_keys: DataFrame, dimension_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the ``status`` of each surrogate key: ``ok``, ``unused``, ``orphan`` or ``wrong_member``.

    ``fact_keys`` has one row per key in the fact table, with its expected member and ``trip_count``.
    """
    member = f"struct({', '.join(dimension.member)})"
    expected_df = fact_keys.selectExpr(
        f"{dimension.id} AS member_id", f"{member} AS meant", "trip_count"
    )
    actual_df = dimension_df.selectExpr(
        f"{dimension.id} AS member_id", f"{member} AS listed"
    )
    status = """CASE
        WHEN meant IS NULL THEN 'unused'
        WHEN listed IS NULL THEN 'orphan'
        WHEN meant = listed THEN 'ok'
        ELSE 'wrong_member' END"""
    return expected_df.join(actual_df, "member_id", "full").selectExpr(
        f"{literal(dimension.name)} AS dimension",
        "member_id",
        "coalesce(trip_count, 0) AS facts",
        f"{status} AS status",
    )


def diff_stars(old: Star, new: Star) -> DataFrame:
    """Return the facts whose counts (``old_facts``, ``new_facts``) differ between two keyed star schemas.

    Facts have no primary key, and each load assigns its own surrogate keys. Facts are therefore compared
    on their measures and the dimension values resolved from their own star. The comparison is null-safe.
    """
    compare_cols = (*MEMBER_COLUMNS, *MEASURES)
    old_df = old.resolved_facts().selectExpr(*compare_cols, "false AS is_new")
    new_df = new.resolved_facts().selectExpr(*compare_cols, "true AS is_new")
    count_aggs = named(old_facts="count_if(NOT is_new)", new_facts="count_if(is_new)")
    return (
        old_df.union(new_df)
        .groupBy(*compare_cols)
        .agg(*count_aggs)
        .filter("old_facts <> new_facts")
    )
