"""Tests for operator results and physical plans with large lookups, skewed keys and large groups."""

import math
import random
import re
from itertools import accumulate

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
)
from tripmill.catalog import get_all_queries
from tripmill.definitions import load_plain_sql
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.components import connected_components
from tripmill.operators.features import enrich_trips
from tripmill.operators.graphs import shortest_paths, pagerank
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import with_exclusive_running_sum
from tripmill.operators.quantiles import exact_quantiles
from tripmill.session import BROADCAST_ROWS_KEY, TASK_ROWS_KEY
from tripmill.sources.tables import spread, table_path
from tripmill.storage.workspace import checkpoint

QUERIES = get_all_queries()
EDGES_SCHEMA = "source bigint, target bigint, weight {}"


def test_lookup_join_is_null_safe(spark, any_size):
    df = frame(
        spark, "key int, n int", [(1, 1), (1, 2), (None, 3), (2, 4)]
    ).repartition(4)
    lookup = checkpoint(
        frame(spark, "key int, name string", [(1, "one"), (None, "none"), (0, "zero")])
    )
    matched = [(None, 3, "none"), (1, 1, "one"), (1, 2, "one")]
    assert collect_sorted_tuples(join_lookup(df, lookup, ["key"])) == matched
    assert collect_sorted_tuples(join_lookup(df, lookup, ["key"], "left")) == [
        *matched,
        (2, 4, None),
    ]
    assert collect_sorted_tuples(join_lookup(df, lookup, ["key"], "semi")) == [
        row[:2] for row in matched
    ]
    assert collect_sorted_tuples(join_lookup(df, lookup, ["key"], "anti")) == [(2, 4)]


def test_large_lookup_is_not_broadcast_and_skewed_key_is_salted(spark, as_if_large):
    skewed_df = spark.range(0, 1600, 1, 16).selectExpr("id DIV 1600 AS key")
    joined_df = join_lookup(skewed_df, checkpoint(spark.range(5).toDF("key")), ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    partition_sizes = [
        row_count
        for _, row_count in collect_sorted_tuples(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 1600 and max(partition_sizes) <= 500


def test_large_lookup_is_not_replicated_without_skew(spark, as_if_large):
    joined_df = join_lookup(
        spark.range(200).toDF("key"), checkpoint(spark.range(50).toDF("key")), ["key"]
    )
    assert "Generate" not in get_physical_plan(joined_df) and joined_df.count() == 50


@pytest.mark.parametrize(
    ("how", "rows"), [("inner", 200), ("semi", 200), ("anti", 19_800), ("left", 20_000)]
)
def test_large_lookup_join_shuffles_few_unmatched_rows(
    spark, configure, capsys, how, rows
):
    configure({BROADCAST_ROWS_KEY: 50, TASK_ROWS_KEY: 1000})
    lookup = checkpoint(
        spark.range(0, 20_000, 100).selectExpr("int(nullif(id, 0)) AS key")
    )
    joined_df = join_lookup(
        spark.range(20_000).selectExpr("nullif(id, 0) AS key"),
        lookup,
        ["key"],
        how,
        few_match=True,
    )
    assert len(joined_df.collect()) == rows
    joined_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) < 1000


def test_running_sum_carries_across_block_boundaries(spark, any_size):
    rng = random.Random(1)
    groups = {
        key: [rng.randint(-3, 3) for _ in range(size)]
        for key, size in ((None, 40), (1, 300), (2, 1))
    }
    rows = [
        (key, position, amount)
        for key, amounts in groups.items()
        for position, amount in enumerate(amounts)
    ]
    rng.shuffle(rows)
    checkpointed = checkpoint(frame(spark, "key int, place int, amount int", rows))
    expected = [
        (key, position, total)
        for key, amounts in groups.items()
        for position, total in enumerate(accumulate([0, *amounts[:-1]]))
    ]
    assert_same_rows(
        with_exclusive_running_sum(checkpointed, ["key"], ["place"], "amount", "total")
        .drop("amount")
        .collect(),
        expected,
    )


def test_quantiles_are_exact_regardless_of_distribution(spark, any_size):
    rng = random.Random(2)
    groups = {
        None: [rng.gauss(0, 100) for _ in range(501)],
        "single": [7.0],
        "repeats": [rng.choice([-0.0, 0.0, 5.0, 5.0, 5.01]) for _ in range(400)],
        "crowded": [10 + rng.random() * 10.0 ** -rng.randint(2, 9) for _ in range(600)],
        "far apart": [-1e300, -1e-300, 5e-324, 1e-300, 1e300],
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    probabilities = {"least": 0, "low": 0.1, "middle": 0.5, "high": 0.99, "most": 1}
    df = frame(spark, "key string, x double", rows)
    result_df = exact_quantiles(
        df, ["key"], "x", probabilities, {"negative": "count_if(x < 0)"}
    )
    expected = [
        (
            key,
            len(values),
            sum(value < 0 for value in values),
            *map(float, np.quantile(values, list(probabilities.values()))),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_pagerank_matches_exact_solution_with_dangling_node(spark):
    damping = 0.85
    edges = [
        (0, 1, 3),
        (1, 0, 1),
        (1, 1, 2),
        (1, 2, 1),
        (3, 2, 5),
        (3, 4, 1),
        (4, 5, 1),
        (5, 4, 1),
    ]
    adjacency = np.zeros((6, 6))
    adjacency[2] = 1
    for source, target, weight in edges:
        adjacency[source, target] = weight
    expected = np.linalg.solve(
        np.eye(6) - damping * (adjacency.T / adjacency.sum(axis=1)),
        np.full(6, (1 - damping) / 6),
    )
    actual = collect_sorted_tuples(
        pagerank(
            frame(spark, EDGES_SCHEMA.format("bigint"), edges), damping, tolerance=1e-6
        ),
        "node",
        "score",
    )
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-6)


def test_shortest_paths_have_no_hop_limit(spark, any_size):
    chain = [(node, node + 1, 1.0) for node in range(9)]
    edges = checkpoint(
        frame(spark, EDGES_SCHEMA.format("double"), [*chain, (0, 9, 20.0), (0, 5, 5.5)])
    )
    assert collect_sorted_tuples(shortest_paths(edges)) == [
        (a, b, b - a) for a in range(10) for b in range(a + 1, 10)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "assign_trip_zones",
        "feed_to_star",
        "match_fare_reversals",
        "merge_trip_corrections",
        "monthly_feature_drift",
        "positional_surrogate_keys",
        "route_fare_outliers",
        "stream_sliding_speed",
        "upsert_dimensions",
    ],
)
def test_large_input_code_paths_match_reference_sql(spark, odd_dir, as_if_large, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, load_plain_sql(name))


def test_cleaning_and_enrichment_avoid_shuffles_and_parse_each_field_once(
    spark, odd_dir
):
    plan = get_physical_plan(
        enrich_trips(clean_trips(spark.read.parquet(table_path(odd_dir, "raw_trips"))))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("RLIKE(fare_amount") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(QUERIES["feature_ranges"](spark, odd_dir))
    assert (
        "LessThanOrEqual(fare_amount,500.0)" in plan
        and "GreaterThan(trip_distance,0.0)" in plan
    )
    assert "tip_amount" not in plan


@pytest.mark.parametrize(
    "name", ["project_fact", "route_fare_outliers", "distance_against_gps"]
)
def test_small_lookup_joins_avoid_shuffle(spark, odd_dir, name):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        QUERIES[name](spark, odd_dir)
    )


def test_repartitions_only_scans_that_leave_cores_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 99, 1, 1), "id").rdd.getNumPartitions() == cores
    assert "Exchange" not in get_physical_plan(
        spread(spark.range(0, 99, 1, 4 * cores), "id")
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(12)]
        + [(100, leaf) for leaf in range(101, 400)]
        + [(-5, 900)] * 2
    )
    result = connected_components(
        checkpoint(frame(spark, "a bigint, b bigint", edges).coalesce(2))
    )
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(result.frame):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-5, 900],
        list(range(13)),
        list(range(100, 400)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
