"""Connected components by iterative graph contraction.

Based on Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions", 2018.
"""

from pyspark.sql import DataFrame

from tripmill.functions.expressions import named
from tripmill.operators.joins import join_lookup
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint


def connected_components(
    edges: MaterializedDataFrame, level: int = 0
) -> MaterializedDataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with its ``component``, the id of one member.

    Each node picks the lowest-hash node among itself and its neighbours as its leader, and nodes with
    the same leader are merged. Each level rehashes and shrinks the graph by a constant factor, so even
    a long chain converges in a few levels. Adjacency lists are never collected.
    """
    neighbours = edges.frame.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    )
    leader_expr = f"min_by(other, xxhash64(other, {level}))"
    leaders = checkpoint(neighbours.groupBy("node").agg(*named(component=leader_expr)))
    contracted_df = map_nodes_to_components(
        map_nodes_to_components(edges.frame, "a", leaders), "b", leaders
    ).filter("a <> b")
    remaining_edges = checkpoint(
        contracted_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    if not remaining_edges.row_count:
        return leaders
    return checkpoint(
        map_nodes_to_components(
            leaders.frame, "component", connected_components(remaining_edges, level + 1)
        )
    )


def map_nodes_to_components(
    df: DataFrame, node_col: str, components: MaterializedDataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its component id, leaving unmatched nodes unchanged."""
    lookup = MaterializedDataFrame(
        components.frame.toDF(node_col, "new_name"), components.row_count
    )
    select_exprs = (
        f"coalesce(new_name, {name}) AS {name}" if name == node_col else name
        for name in df.columns
    )
    return join_lookup(df, lookup, [node_col], "left").selectExpr(*select_exprs)
