"""Iterative algorithms on a weighted, directed graph given as ``source``, ``target`` and ``weight`` columns."""

from pyspark.sql import DataFrame

from tripmill.functions.expressions import double, named
from tripmill.operators.joins import join_lookup
from tripmill.session import get_shuffle_partitions
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_STEPS_PER_CHECKPOINT = 3
_RANK_STEPS_PER_CHECKPOINT = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its ``out_weight`` and PageRank ``score``. Scores sum to 1.

    Dangling nodes distribute their score uniformly across all nodes, which makes the scores proportional
    to the solution of ``visits = 1 + damping * incoming visits``. Each iteration is a join and a sum.
    Iteration stops once the total absolute change is at most ``tolerance`` times the total visits.
    """
    checkpointed_edges = checkpoint(edges)
    endpoints = checkpointed_edges.frame.selectExpr(
        "stack(2, source, bigint(weight), target, 0L) AS (source, weight)"
    )
    nodes = checkpoint(
        endpoints.groupBy("source").agg(*named(out_weight="sum(weight)"))
    )
    # Zero-weight self-loops keep every node in the state and carry its out-weight and previous visits.
    transitions = checkpoint(
        join_lookup(checkpointed_edges.frame, nodes, ["source"])
        .selectExpr(
            "source AS node",
            "target",
            f"{double(damping)} * weight / out_weight AS share",
            "NULL AS own",
        )
        .union(nodes.frame.selectExpr("source", "source", "0d", "out_weight"))
    )
    rank_aggs = named(
        visits="1 + sum(share * visits)",
        before="max(nvl2(own, visits, NULL))",
        out_weight="max(own)",
    )
    state = nodes.frame.selectExpr(
        "source AS node", f"{double(1 / (1 - damping))} AS visits"
    )
    while True:
        for _ in range(_RANK_STEPS_PER_CHECKPOINT):
            contributions = join_lookup(
                state.select("node", "visits"), transitions, ["node"], may_be_hot=False
            )
            state = contributions.groupBy(*named(node="target")).agg(*rank_aggs)
        checkpointed_state = checkpoint(
            state,
            total="coalesce(sum(visits), 1)",
            handed_on=f"{double(damping)} * coalesce(sum(if(out_weight > 0, visits, 0)), 0)",
            change="coalesce(sum(abs(visits - before)), 0)",
        )
        total = checkpointed_state.figures["total"]
        if checkpointed_state.figures["change"] <= tolerance * total:
            return checkpointed_state.frame.selectExpr(
                "node", "out_weight", f"visits / {double(total)} AS score"
            )
        # The total converges slowest. Rescaling so that visits lost equal visits added saves most iterations.
        scale = nodes.row_count / (total - checkpointed_state.figures["handed_on"])
        state = checkpointed_state.frame.selectExpr(
            "node", f"visits * {double(scale)} AS visits"
        )


def shortest_paths(edges: MaterializedDataFrame) -> DataFrame:
    """Return the minimum total ``weight`` from each ``source`` to every other reachable ``target``.

    Only paths that improved in the previous iteration are extended. Paths are partitioned by source,
    so iterations between checkpoints need no shuffle when the edges are broadcast.
    """
    nodes = edges.frame.selectExpr("target AS node").distinct()
    transitions = checkpoint(
        edges.frame.selectExpr(
            "source AS node", "true AS improved", "target", "weight AS step"
        ).union(nodes.selectExpr("node", "explode(array(true, false))", "node", "0d"))
    )
    num_partitions = get_shuffle_partitions(edges.frame.sparkSession)
    min_weight_aggs = named(
        weight="min(weight + step)", before="min(if(node = target, weight, NULL))"
    )
    paths = edges.frame.selectExpr(
        "source", "target AS node", "weight", "true AS improved"
    )
    improved_count = edges.row_count
    while improved_count:
        paths = paths.repartition(num_partitions, "source")
        for _ in range(_STEPS_PER_CHECKPOINT):
            paths = (
                join_lookup(paths, transitions, ["node", "improved"], may_be_hot=False)
                .groupBy("source", "target")
                .agg(*min_weight_aggs)
                .selectExpr(
                    "source",
                    "target AS node",
                    "weight",
                    "NOT weight <=> before AS improved",
                )
            )
        checkpointed_paths = checkpoint(paths, improved="count_if(improved)")
        paths = checkpointed_paths.frame
        improved_count = checkpointed_paths.figures["improved"]
    return paths.filter("source <> node").selectExpr(
        "source", "node AS target", "weight"
    )
