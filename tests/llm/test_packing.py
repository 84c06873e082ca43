"""Tests for sequence packing: token preservation, packing efficiency and cost balancing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_tuples
from tripmill.llm import queries
from tripmill.llm.packing import (
    PackingConfig,
    assemble_sequences,
    balance_pieces,
    pack_documents,
)


def check_contiguous_extents(extents):
    """Assert that each key's (key, start, length) extents are contiguous from 0; return the total length per key."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(extents):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return dict(end_offsets)


def pack_sequences(lengths, config):
    sequences = defaultdict(list)
    for placement in balance_pieces(lengths, config):
        sequences[placement.sequence_no].append(placement.length)
    return list(sequences.values())


@given(st.lists(st.integers(1, 64), max_size=80), st.integers(1, 8))
def test_every_token_is_placed_once_within_capacity(lengths, min_cut):
    placements = list(
        balance_pieces(lengths, PackingConfig(capacity=64, min_cut=min_cut))
    )
    assert check_contiguous_extents(
        (p.piece_no, p.skipped, p.length) for p in placements
    ) == dict(enumerate(lengths))
    sequence_lengths = check_contiguous_extents(
        (p.sequence_no, p.offset, p.length) for p in placements
    )
    assert max(sequence_lengths.values(), default=0) <= 64
    assert len(sequence_lengths) <= sum(lengths) / (64 - 2 * min_cut) + 1


def test_piece_is_assigned_to_lowest_cost_sequence_not_shortest():
    lengths = [60, 35, 30, 10]
    assert pack_sequences(lengths, PackingConfig(capacity=100, quadratic_cost=0)) == [
        [60, 10],
        [35, 30],
    ]
    assert pack_sequences(lengths, PackingConfig(capacity=100, quadratic_cost=1)) == [
        [60],
        [35, 30, 10],
    ]


def test_pieces_just_over_half_capacity_are_split_to_fill_gaps():
    assert len(pack_sequences([2100] * 200, PackingConfig())) == 103


def test_preserves_all_tokens_for_edge_case_rows(odd_documents, encoder):
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pack_documents(odd_documents, encoder).collect():
        actual[piece.doc_id].update(np.frombuffer(piece.ids, "<u4").tolist())
    for doc_id, text in EDGE_CASE_TEXTS:
        expected[doc_id].update(brute_force.token_ids(text))
    assert actual == expected


def test_multi_pool_packing_is_independent_of_partitioning(spark, encoder):
    docs = documents(spark, [(i, generate_text(i, i)) for i in range(90)])
    config = PackingConfig(128, pool_bytes=5000)
    pieces_df = pack_documents(docs, encoder, config)
    placements = collect_sorted_tuples(pieces_df, "sequence_id", "offset", "ids")
    assert placements == collect_sorted_tuples(
        pack_documents(docs.repartition(5), encoder, config),
        "sequence_id",
        "offset",
        "ids",
    )
    for sequence in assemble_sequences(pieces_df, 7, config).collect():
        piece_bytes = [
            bytes(ids)
            for sequence_id, _, ids in placements
            if sequence_id == sequence.sequence_id
        ]
        assert sequence.lengths == [len(ids) // 4 for ids in piece_bytes]
        assert sequence.ids == b"".join(piece_bytes) + brute_force.ids_to_bytes(
            [7] * (128 - sum(sequence.lengths))
        )


def test_duplicate_rows_exceeding_pool_size_are_packed_in_batches(
    spark, encoder, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    pieces = pack_documents(
        documents(spark, [(1, generate_text(1, 9))] * 400),
        encoder,
        PackingConfig(128, pool_bytes=100),
    ).collect()
    sequence_lengths = check_contiguous_extents(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    ).values()
    assert max(sequence_lengths) <= 128 and sum(sequence_lengths) == 400 * len(
        brute_force.token_ids(generate_text(1, 9))
    )


def test_empty_input_returns_no_rows(no_documents, encoder):
    assert pack_documents(no_documents, encoder).collect() == []


def test_report_covers_all_documents_with_low_padding(spark, data_dir, table):
    tokens_by_doc = {
        doc_id: brute_force.token_ids(text)
        for doc_id, text in table("documents", "doc_id", "text")
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert check_contiguous_extents(
        (piece.doc_id, piece.start, piece.length) for piece in pieces
    ) == {doc_id: len(tokens_by_doc[doc_id]) for doc_id in tokens_by_doc}
    for piece in pieces:
        expected_ids = tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(brute_force.ids_to_bytes(expected_ids)),
            len(tokens_by_doc[piece.doc_id]),
        )
    sequence_lengths = check_contiguous_extents(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    ).values()
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )
