"""Dimension members and their surrogate keys.

Ids are assigned in first-seen order. Tables have no inherent row order, so the caller specifies the
columns that uniquely determine each row's position in the source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmill.functions.expressions import named
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import with_row_number, with_exclusive_running_sum
from tripmill.schema import TIME_SLOT
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_BUCKET_BITS = 12


@dataclass(frozen=True)
class Dimension:
    """A dimension's name and the trip columns that form its natural key."""

    name: str
    member: tuple[str, ...]

    @property
    def table(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_id"


TIME = Dimension("time", TIME_SLOT)
PAYMENT = Dimension("payment", ("payment_type",))
DIMENSIONS = (TIME, PAYMENT)


def distinct_members(trips: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct dimension members in ``trips``. Null counts as a member."""
    return trips.select(*dimension.member).distinct()


def aggregate_member_occurrences(
    trips: DataFrame,
    order_by: Sequence[str],
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> MaterializedDataFrame:
    """Return each combination of members with its ``first_seen`` position and ``trip_count``.

    A single scan covers all dimensions, and only the aggregated combinations are shuffled.
    """
    columns = [name for dimension in dimensions for name in dimension.member]
    aggs = named(first_seen=f"min({_sort_key_expr(order_by)})", trip_count="count(*)")
    return checkpoint(trips.groupBy(*columns).agg(*aggs))


def get_dimension_members(
    occurrences: MaterializedDataFrame, dimension: Dimension
) -> MaterializedDataFrame:
    """Roll up ``occurrences`` to a single dimension. The result's ``row_count`` is an upper bound."""
    aggs = named(first_seen="min(first_seen)", trip_count="sum(trip_count)")
    return MaterializedDataFrame(
        occurrences.frame.groupBy(*dimension.member).agg(*aggs), occurrences.row_count
    )


def assign_member_ids(
    members: MaterializedDataFrame, dimension: Dimension, start: int
) -> DataFrame:
    """Add consecutive ids from ``start`` to ``members``, in first-seen order."""
    return with_row_number(
        members, [], ["first_seen", *dimension.member], dimension.id, start
    )


def dense_surrogate_keys(
    occurrences: MaterializedDataFrame, dimension: Dimension, start: int = 0
) -> DataFrame:
    """Build the dimension table with consecutive ids from ``start``."""
    numbered_df = assign_member_ids(
        get_dimension_members(occurrences, dimension), dimension, start
    )
    return numbered_df.selectExpr(dimension.id, *dimension.member)


def positional_surrogate_keys(
    trips: DataFrame,
    occurrences: MaterializedDataFrame,
    dimension: Dimension,
    order_by: Sequence[str],
    start: int = 0,
) -> DataFrame:
    """Build the dimension table using the position of each member's first trip, counted from ``start``, as its id.

    To avoid a global sort, trips are counted in buckets of the leading sort column, which must be an
    integer. Only buckets that contain a member's first occurrence are counted at row level.
    """
    members = get_dimension_members(occurrences, dimension)
    leading_col = "first_seen" if len(order_by) == 1 else f"first_seen.{order_by[0]}"
    first_seen_buckets = members.frame.selectExpr(
        f"{_bucket_expr(leading_col)} AS span", "true AS marked"
    ).distinct()
    sort_keys_df = trips.selectExpr(
        f"{_bucket_expr(order_by[0])} AS span", f"{_sort_key_expr(order_by)} AS place"
    )
    segment_counts = checkpoint(
        join_lookup(
            sort_keys_df,
            MaterializedDataFrame(first_seen_buckets, members.row_count),
            ["span"],
            "left",
        )
        .groupBy("span", *named(single="if(marked, place, NULL)"))
        .agg(*named(first_seen="min(place)", trips="count(*)"))
    )
    positions_df = with_exclusive_running_sum(
        segment_counts, [], ["first_seen"], "trips", "position"
    )
    return join_lookup(positions_df, members, ["first_seen"]).selectExpr(
        f"position + {start} AS {dimension.id}", *dimension.member
    )


def merge_members(
    existing_df: DataFrame, occurrences: MaterializedDataFrame, dimension: Dimension
) -> tuple[MaterializedDataFrame, MaterializedDataFrame]:
    """Merge incoming members into a dimension and return the full deduplicated dimension and its new rows.

    Existing ids are preserved. New ids continue consecutively from the largest existing id, in first-seen order.
    """
    incoming_df = get_dimension_members(occurrences, dimension).frame
    merged = checkpoint(
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*dimension.member)
        .agg(
            *named(
                known_id=f"min({dimension.id})",
                last_id=f"max({dimension.id})",
                first_seen="min(first_seen)",
            )
        ),
        new="count_if(known_id IS NULL)",
        next_id="coalesce(max(last_id) + 1, 0)",
    )
    new_members = MaterializedDataFrame(
        merged.frame.filter("known_id IS NULL"), merged.figures["new"]
    )
    inserts_df = assign_member_ids(
        new_members, dimension, merged.figures["next_id"]
    ).selectExpr(dimension.id, *dimension.member)
    retained_df = merged.frame.filter("known_id IS NOT NULL").selectExpr(
        f"known_id AS {dimension.id}", *dimension.member
    )
    dimension_df = (
        retained_df.union(inserts_df) if new_members.row_count else retained_df
    )
    return MaterializedDataFrame(dimension_df, merged.row_count), MaterializedDataFrame(
        inserts_df, new_members.row_count
    )


def deduplicate_members(
    existing_df: DataFrame, dimension: Dimension
) -> MaterializedDataFrame:
    """Deduplicate an external dimension to prevent join fan-out, keeping the smallest id for each member."""
    return checkpoint(
        existing_df.groupBy(*dimension.member).agg(
            *named(**{dimension.id: f"min({dimension.id})"})
        )
    )


def _sort_key_expr(order_by: Sequence[str]) -> str:
    return order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"


def _bucket_expr(position: str) -> str:
    return f"shiftright({position}, {_BUCKET_BITS})"
