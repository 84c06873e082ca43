"""Tests for Wu-Manber search and word-level benchmark leak detection against brute-force references."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, frame, get_physical_plan
from tripmill.llm import queries
from tripmill.llm.decontamination import drop_contaminated, find_leaks
from tripmill.llm.wu_manber import WuManber
from tripmill.sources.tables import table_path

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (1, " ".join(generate_text(8).split()[5:30]).upper().replace(" ", ", ")),
    (10, "Two words!"),
    (9, "two-words"),
    (9, "世界 😀"),
    (None, "word"),
    (2, None),
    (3, "?!"),
    (4, " ".join(generate_text(11, 70_000).split()[-10:])),
    (5, " ".join(generate_text(7).split()[:9]) + " other"),
    (6, "same line same line"),
]


@given(
    st.sets(st.text("ab", min_size=1, max_size=40), max_size=12),
    st.text("ab", max_size=30),
    st.randoms(),
)
def test_wu_manber_finds_all_occurrences(patterns, filler, rng):
    patterns = sorted(patterns)
    text = "".join(rng.choice([*patterns, filler]) for _ in range(40))
    starts, pattern_indices = WuManber(pa.array(patterns, pa.string())).find(
        np.frombuffer(text.encode(), np.uint8)
    )
    expected = [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]
    assert sorted(zip(starts, pattern_indices)) == expected


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 200], ids=["one shard", "several shards"]
)
def test_edge_case_rows_match_brute_force(spark, odd_documents, shard_bytes):
    leaks_df = find_leaks(
        odd_documents,
        frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        shard_bytes=shard_bytes,
    )
    doc_ids, texts = zip(*EDGE_CASE_TEXTS)
    assert_same_rows(
        leaks_df.collect(),
        [
            (doc_id, *overlap)
            for doc_id, overlap in zip(
                doc_ids, brute_force.find_benchmark_overlaps(texts, BENCHMARK_ITEMS)
            )
        ],
    )


def test_find_leaks_respects_document_boundaries_without_shuffle(spark):
    docs = documents(
        spark, [(1, "one two"), (2, "words three"), (3, "xtwo wordsx")]
    ).coalesce(1)
    leaks_df = find_leaks(docs, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    assert [row.hit_words for row in leaks_df.collect()] == [[], [], []]
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_only_contaminated_rows_are_dropped(spark, odd_documents):
    clean_df = drop_contaminated(
        odd_documents, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    rows = odd_documents.collect()
    overlaps = brute_force.find_benchmark_overlaps(
        [row.text for row in rows], BENCHMARK_ITEMS
    )
    assert clean_df.dtypes == odd_documents.dtypes
    assert_same_rows(
        clean_df.collect(),
        [row for row, (_, positions, _) in zip(rows, overlaps) if not positions],
    )


def test_handles_empty_documents_or_benchmark(spark, odd_documents, no_documents):
    assert (
        find_leaks(
            no_documents, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        odd_documents, frame(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_report_matches_brute_force(spark, data_dir, table):
    doc_ids, texts = zip(*table("documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(positions),
        )
        for doc_id, (n_words, positions, item_ids) in zip(
            doc_ids,
            brute_force.find_benchmark_overlaps(
                texts, table("benchmark", "item_id", "text")
            ),
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_leaks(spark, data_dir).collect(), expected)


def test_report_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = conn.sql(queries.BENCHMARK_LEAKS_SQL).fetchall()
    assert_same_rows(queries.benchmark_leaks(spark, data_dir).collect(), expected)
