"""Similarity join of 64-bit fingerprints by Hamming distance, using pairwise traversal of a binary trie.

Each node is a bit prefix. A node pair tracks the Hamming distance between its prefixes and is pruned
once that exceeds the maximum distance. Spark expands the top of the trie with joins until both nodes
of a pair are small. Tasks then traverse these subtrie pairs down to the leaves.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.functions.expressions import array, named
from tripmill.llm.tasks import map_batches
from tripmill.operators.joins import join_lookup
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_BITS = 64
_BITS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 1 << 15


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, subtrie_size: int = 1 << 15
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all close pairs.

    Two distinct ``fingerprint`` values are close if they differ in at most ``max_distance`` bits. Every
    close pair is found, but each task emits only a spanning forest, so output stays linear for dense clusters.
    A skewed prefix is split until at most ``subtrie_size`` fingerprints share it.
    """

    def build_spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for depth, left, right in zip(
                batch["depth"].to_pylist(), batch["left_keys"], batch["right_keys"]
            ):
                sides = [
                    side.values.to_numpy().view(np.uint64) for side in (left, right)
                ]
                keys = np.union1d(*sides)
                bounds = [
                    np.searchsorted(keys, side.min()) + np.array([0, len(side)])
                    for side in sides
                ]
                roots = np.arange(len(keys))
                for left_indices, right_indices in find_close_pairs(
                    keys, *bounds, depth, max_distance
                ):
                    roots = _union_roots(roots, left_indices, right_indices)
                is_non_root = keys != keys[roots]
                yield [
                    keys[is_non_root].view(np.int64),
                    keys[roots[is_non_root]].view(np.int64),
                ]

    pairs_df = functools.reduce(
        lambda a, b: a.union(b),
        _iter_subtrie_pairs(fingerprints, max_distance, subtrie_size),
    )
    return map_batches(pairs_df, build_spanning_forests, "a bigint, b bigint")


def find_close_pairs(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each close pair under two nodes at ``depth`` once, as indices into the sorted ``keys``.

    A node is represented by the index range of its keys. The frontier is traversed depth-first in
    bounded batches; its rows hold the two ranges and the Hamming distance between the prefixes.
    """
    bit_prefix_sums = functools.cache(
        lambda bit: np.cumsum(np.r_[0, (keys >> np.uint64(bit) & 1).astype(int)])
    )
    prefix_xor = int(keys[left[0]] ^ keys[right[0]]) >> (_BITS - depth)
    stack = [(depth, np.array([[*left, *right, prefix_xor.bit_count()]]).T)]
    while stack:
        depth, frontier = stack.pop()
        left_start, left_stop, right_start, right_stop, distances = frontier
        is_leaf_pair = (left_stop - left_start == 1) & (right_stop - right_start == 1)
        left_indices = left_start[is_leaf_pair]
        right_indices = right_start[is_leaf_pair]
        is_close = (left_indices != right_indices) & (
            np.bitwise_count(keys[left_indices] ^ keys[right_indices]) <= max_distance
        )
        if is_close.any():
            yield left_indices[is_close], right_indices[is_close]
        if not is_leaf_pair.all():
            children = _expand_frontier(
                frontier[:, ~is_leaf_pair],
                bit_prefix_sums(_BITS - 1 - depth),
                max_distance,
            )
            batch_starts = range(0, children.shape[1], _PAIR_BATCH_SIZE)
            stack.extend(
                (depth + 1, children[:, start : start + _PAIR_BATCH_SIZE])
                for start in batch_starts
            )


def _expand_frontier(
    frontier: np.ndarray, bit_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs of non-empty child nodes whose prefixes are within ``max_distance``."""

    def split_ranges(
        start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_index = stop - (bit_prefix_sums[stop] - bit_prefix_sums[start])
        return [(start, split_index), (split_index, stop)]

    left_ranges = split_ranges(*frontier[:2])
    right_ranges = split_ranges(*frontier[2:4])
    children = []
    for left_bit, right_bit in itertools.product((0, 1), repeat=2):
        left, right, distances = (
            left_ranges[left_bit],
            right_ranges[right_bit],
            frontier[4] + (left_bit != right_bit),
        )
        is_candidate = (
            (left[0] < left[1]) & (right[0] < right[1]) & (distances <= max_distance)
        )
        if left_bit > right_bit:
            # When a node is paired with itself, child pair (1, 0) duplicates (0, 1).
            is_candidate &= frontier[0] != frontier[2]
        candidate_indices = np.flatnonzero(is_candidate)
        children.append(
            np.stack(
                [column[candidate_indices] for column in (*left, *right, distances)]
            )
        )
    return np.hstack(children)


def _union_roots(
    roots: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Merge the union-find sets of each pair; ``roots`` maps each index to the smallest index in its set."""
    while not np.array_equal(
        left_roots := roots[left_indices], right_roots := roots[right_indices]
    ):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _iter_subtrie_pairs(
    fingerprints: DataFrame, max_distance: int, subtrie_size: int
) -> Iterator[DataFrame]:
    """Yield, per depth, the candidate pairs whose nodes fit ``subtrie_size``, with the keys of both nodes."""
    fan_out = 1 << _BITS_PER_JOIN
    xor_masks = array(
        mask for mask in range(fan_out) if mask.bit_count() <= max_distance
    )
    oversized_df = fingerprints.sparkSession.range(0, 1, 1, 1).selectExpr(
        "id AS left", "id AS right"
    )
    for depth in range(_BITS_PER_JOIN, _BITS + 1, _BITS_PER_JOIN):
        prefixed_df = fingerprints.selectExpr(
            "fingerprint", f"shiftrightunsigned(fingerprint, {_BITS - depth}) AS node"
        )
        node_sizes_df = prefixed_df.groupBy("node").count()
        child_pairs_df = (
            oversized_df.selectExpr("left", "right", f"explode({xor_masks}) AS flip")
            .filter(f"bit_count(left ^ right) + bit_count(flip) <= {max_distance}")
            .selectExpr("*", f"explode(sequence(0, {fan_out - 1})) AS bits")
            .filter("left <> right OR bits <= (bits ^ flip)")
            .selectExpr(
                f"shiftleft(left, {_BITS_PER_JOIN}) | bits AS left",
                f"shiftleft(right, {_BITS_PER_JOIN}) | (bits ^ flip) AS right",
            )
            .join(node_sizes_df.toDF("left", "left_size"), "left")
            .join(node_sizes_df.toDF("right", "right_size"), "right")
            .selectExpr(
                "left",
                "right",
                f"greatest(left_size, right_size) > {subtrie_size} AS is_crowded",
            )
        )
        pairs = checkpoint(child_pairs_df, crowded="count_if(is_crowded)")
        oversized_df = pairs.frame.filter("is_crowded")
        small_df = pairs.frame.filter("NOT is_crowded")
        if pairs.row_count > pairs.figures["crowded"] or not pairs.row_count:
            subtries_df = (
                _below(prefixed_df, small_df, pairs)
                .groupBy("node")
                .agg(*named(keys="collect_list(fingerprint)"))
            )
            yield (
                small_df.join(
                    subtries_df.toDF("left", "left_keys").hint("merge"), "left"
                )
                .join(subtries_df.toDF("right", "right_keys").hint("merge"), "right")
                .selectExpr(f"{depth} AS depth", "left_keys", "right_keys")
            )
        if not pairs.figures["crowded"]:
            return
        fingerprints = _below(prefixed_df, oversized_df, pairs)


def _below(
    fingerprints: DataFrame, selected_pairs: DataFrame, all_pairs: MaterializedDataFrame
) -> DataFrame:
    """Return the fingerprints whose ``node`` appears in ``selected_pairs``, a subset of ``all_pairs``."""
    nodes_df = selected_pairs.selectExpr(
        "explode(array(left, right)) AS node"
    ).distinct()
    return join_lookup(
        fingerprints,
        MaterializedDataFrame(nodes_df, 2 * all_pairs.row_count),
        ["node"],
        "semi",
    )
