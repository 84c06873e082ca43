"""Tests that token counts and token files match the reference tokenizer libraries."""

import io
import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows
from tripmill.errors import SettingsError
from tripmill.llm import encoding, queries
from tripmill.llm.encoding import Encoder
from tripmill.llm.tables import get_tokenizer_path
from tripmill.llm.token_counts import count_tokens
from tripmill.llm.token_files import TokenFileLayout, TokenFileReader, TokenFileWriter
from tripmill.llm.token_store import TokenStore

MODEL_FILE = "piece_bpe_32k.model"


def piece_count(text):
    return len(brute_force.tokenizer(MODEL_FILE).encode(text or ""))


@pytest.mark.parametrize("common", [0, 20, 250_000])
def test_token_counts_are_independent_of_common_pre_token_limit(odd_documents, common):
    occurrences = Counter(EDGE_CASE_TEXTS)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            piece_count(text),
            occurrences[doc_id, text],
        )
        for doc_id, text in occurrences
    ]
    assert_same_rows(
        count_tokens(odd_documents, get_tokenizer_path(MODEL_FILE), common).collect(),
        expected,
    )


def test_texts_with_null_doc_ids_are_counted_separately(spark, as_if_large):
    texts = [generate_text(i, 5 + i) for i in range(30)]
    documents_df = documents(spark, [(None, text) for text in texts * 2])
    counts_df = count_tokens(
        documents_df, get_tokenizer_path(MODEL_FILE), scouted_documents=10
    )
    assert_same_rows(
        counts_df.collect(), [(None, len(text), piece_count(text), 2) for text in texts]
    )


def test_token_counts_match_tokenizer_for_whitespace_combinations(spark):
    texts = list(
        map(
            "".join,
            itertools.product(
                ["", " ", " " * 17, "\n", "▁", "the", "é\t", "\r"], repeat=4
            ),
        )
    )
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), get_tokenizer_path(MODEL_FILE), 10
    )
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == dict(
        enumerate(map(piece_count, texts))
    )


def test_count_tokens_returns_no_rows_for_empty_input(no_documents):
    assert count_tokens(no_documents, get_tokenizer_path(MODEL_FILE)).collect() == []


def test_token_counts_query_matches_tokenizer(spark, data_dir, table):
    expected_counts = [
        (doc_id, len(text.encode()), piece_count(text))
        for doc_id, text in table("documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.token_counts(spark, data_dir).collect(),
        [(*row, row[2] > 4096) for row in expected_counts],
    )


@given(
    st.lists(
        st.text(st.sampled_from("aAbsé ßÉµİ'.,!?1\n\t\xa0\u0301"), max_size=40)
        | st.text(),
        min_size=1,
    )
)
def test_encoder_fast_paths_match_tokenizer_under_cache_eviction(encoder, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "_REMEMBERED_BYTES", 200)
        (encoded,) = encoder.encode(
            [pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})]
        )
    ids_per_document = np.split(encoded.ids, np.cumsum(encoded.lengths)[:-1])
    assert [ids.tolist() for ids in ids_per_document] == list(
        map(brute_force.token_ids, texts)
    )


@given(
    st.data(),
    st.sampled_from(["<u2", "<u4"]),
    st.sampled_from(["byte", "bit"]),
    st.integers(1, 20),
)
def test_token_file_round_trips_any_range(data, id_dtype, planes, ids_per_block):
    ids_per_document = data.draw(
        st.lists(
            st.lists(st.integers(0, np.iinfo(id_dtype).max), max_size=30), max_size=5
        )
    )
    writer = TokenFileWriter(
        stream := io.BytesIO(),
        np.dtype(id_dtype),
        TokenFileLayout(ids_per_block, planes),
    )
    for doc_id, ids in enumerate(ids_per_document):
        writer.add([doc_id], np.array([len(ids)]), np.array(ids, id_dtype))
    writer.finish()
    reader, ids = TokenFileReader(stream), list(itertools.chain(*ids_per_document))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.doc_tokens.tolist() == list(map(len, ids_per_document))
    assert (
        reader.ids(0, len(ids)).tolist() == ids
        and reader.ids(start, stop).tolist() == ids[start:stop]
    )


def test_reader_rejects_truncated_file():
    writer = TokenFileWriter(
        stream := io.BytesIO(), np.dtype("<u2"), TokenFileLayout(4)
    )
    writer.add([1], np.array([9]), np.arange(9))
    with pytest.raises(ValueError, match="not written to its end"):
        TokenFileReader(stream)


@pytest.mark.parametrize(
    ("vocabulary", "end_id", "planes"),
    [("word_bpe_49k.json", 2, "byte"), ("byte_bpe_50k.json", 70_000, "bit")],
)
def test_store_round_trips_edge_case_rows_in_order(
    spark, folder, odd_documents, as_if_large, vocabulary, end_id, planes
):
    store = TokenStore(folder)
    store.write(
        odd_documents,
        Encoder(spark, get_tokenizer_path(vocabulary), end_id),
        TokenFileLayout(1000, planes),
    )
    actual = sorted(store.read().collect(), key=lambda row: row.start)
    expected = [
        (
            doc_id,
            brute_force.ids_to_bytes(brute_force.token_ids(text, vocabulary, end_id)),
        )
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        -10,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
        8,
        11,
        12,
        13,
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert store.manifest().count() > 1


def test_store_splits_skewed_doc_id_across_write_tasks(
    spark, folder, encoder, as_if_large
):
    store = TokenStore(folder)
    store.write(
        spark.range(0, 400, 1, 4).selectExpr("7L AS doc_id", "'again' AS text"), encoder
    )
    assert [entry.n_documents for entry in store.manifest().collect()] == [100] * 4
    assert sorted(row.start for row in store.read().collect()) == list(range(0, 800, 2))


def test_store_ignores_orphaned_file_and_rejects_overwrite(
    spark, folder, tmp_path, encoder
):
    store = TokenStore(folder)
    documents_df = documents(spark, [(1, generate_text(1))])
    store.write(documents_df, encoder)
    (tmp_path / "tables" / "tokens" / "000000-0000-lost.tokens").write_bytes(
        b"half a file"
    )
    with pytest.raises(SettingsError, match="already"):
        store.write(documents_df, encoder)
    assert store.read().count() == 1


def test_empty_input_creates_empty_store(folder, no_documents, encoder):
    TokenStore(folder).write(no_documents, encoder)
    assert TokenStore(folder).read().collect() == []


def test_stored_tokens_query_matches_tokenizer(spark, data_dir, table):
    encoded = [
        (doc_id, brute_force.token_ids(text))
        for doc_id, text in sorted(table("documents", "doc_id", "text"))
    ]
    offsets = itertools.accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(brute_force.ids_to_bytes(ids)))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert_same_rows(queries.stored_tokens(spark, data_dir).collect(), expected)
