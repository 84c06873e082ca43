"""Tests that tasks recomputed after executor loss produce output consistent with the other tasks."""

import pytest

from tests.support import assert_same_rows
from tripmill.llm import queries


@pytest.fixture
def tracker(spark):
    return spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()


def get_shuffle_ids(spark, tracker):
    return set(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            tracker.shuffleStatuses().keySet()
        )
    )


@pytest.mark.parametrize("query", [queries.token_counts, queries.packed_pieces])
def test_results_are_unchanged_after_partial_shuffle_output_loss(
    spark, data_dir, configure, tracker, query
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    result_df = query(spark, data_dir)
    existing_shuffle_ids = get_shuffle_ids(spark, tracker)
    expected = result_df.collect()
    output_counts = {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in get_shuffle_ids(spark, tracker) - existing_shuffle_ids
    }
    block_manager_id = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().shuffleServerId()
    )
    for shuffle_id in output_counts:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    assert output_counts and all(
        tracker.getNumAvailableOutputs(shuffle_id) == count - 1
        for shuffle_id, count in output_counts.items()
    )
    assert_same_rows(result_df.collect(), expected)
    assert all(
        tracker.getNumAvailableOutputs(shuffle_id) == count
        for shuffle_id, count in output_counts.items()
    )
