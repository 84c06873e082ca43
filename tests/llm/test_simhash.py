"""Tests that the SimHash trie join matches an all-pairs comparison, even for densely clustered fingerprints."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, frame, collect_sorted_tuples
from tripmill.llm import queries
from tripmill.llm.hamming_trie import find_close_pairs, find_spanning_edges
from tripmill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def generate_clustered_keys(rng, n_random_centers, keys_per_center, bits=range(64)):
    centers = [rng.getrandbits(64) for _ in range(n_random_centers)] + [0, 2**64 - 1]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3)))
        for _ in itertools.count()
    )
    return sorted(
        {
            center ^ next(flip_masks)
            for center in centers
            for _ in range(keys_per_center)
        }
    )


def to_signed_int64(key):
    return key - (key >> 63 << 64)


@given(st.integers(), st.integers(0, 4))
def test_trie_traversal_yields_each_close_pair_once(seed, max_distance):
    keys = generate_clustered_keys(random.Random(seed), 3, 20)
    root = np.array([0, len(keys)])
    actual = [
        pair
        for batch in find_close_pairs(
            np.array(keys, np.uint64), root, root, 0, max_distance
        )
        for pair in zip(*batch)
    ]
    pairs = itertools.combinations(range(len(keys)), 2)
    assert sorted(actual) == [
        (a, b) for a, b in pairs if (keys[a] ^ keys[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("subtrie_size", [1000, 20], ids=["roomy", "crowded"])
def test_trie_partitioning_preserves_connected_components(spark, subtrie_size):
    keys = generate_clustered_keys(
        random.Random(1), 10, 40, bits=[*range(52, 64), 0, 30]
    )
    fingerprints_df = frame(
        spark, "fingerprint bigint", [(to_signed_int64(key),) for key in keys]
    ).coalesce(2)
    edges = collect_sorted_tuples(find_spanning_edges(fingerprints_df, 2, subtrie_size))
    expected = brute_force.group_near_duplicates(
        {to_signed_int64(key): key for key in keys}
    )
    assert brute_force.find_connected_components(expected, edges) == expected


def test_assigns_fingerprints_and_groups_to_edge_case_rows(odd_documents):
    groups = {1: 1, 2: 1, 3: 1, 7: -10}
    expected = [
        (
            doc_id,
            to_signed_int64(brute_force.fingerprint(text)),
            groups.get(doc_id, doc_id),
        )
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(find_near_duplicate_groups(odd_documents).collect(), expected)


def test_deduplication_keeps_one_row_per_group(spark, with_clashing_columns, any_size):
    long_text = generate_text(1, 4000)
    expected = [
        (1, long_text + " more"),
        (3, generate_text(3)),
        (4, generate_text(4)),
        (4, generate_text(5)),
        (None, generate_text(6)),
        (7, None),
    ]
    duplicates = [
        (2, long_text.upper()),
        (None, long_text),
        (3, generate_text(3)),
        (None, generate_text(6)),
        (8, ""),
    ]
    docs = with_clashing_columns(documents(spark, duplicates + expected))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []


def test_report_matches_all_pairs_comparison(spark, data_dir, table):
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in table("documents", "doc_id", "text")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in brute_force.group_near_duplicates(fingerprints).items()
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir).collect(), expected)
