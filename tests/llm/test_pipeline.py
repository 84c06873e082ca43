"""End-to-end tests for the corpus pipeline, from filtering through packing."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text
from tests.support import make_arrow_table
from tripmill.errors import SettingsError
from tripmill.sources.tables import table_path
from tripmill.storage.folder import TableFolder

LEAKED_TEXT = " ".join(generate_text(4).split()[20:32])
# Dummy password, not a real credential.
TEXT_WITH_SECRET = generate_text(5) + " password=made-up-value here"


def write_data_dir(path, rows):
    full_rows = [(doc_id, text, "en", None, None, "extra") for doc_id, text in rows]
    pq.write_table(
        make_arrow_table(f"{DOCUMENTS_SCHEMA}, kept string", full_rows),
        table_path(path, "documents"),
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, LEAKED_TEXT)]),
        table_path(path, "benchmark"),
    )
    return str(path)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_packs_only_clean_deduplicated_documents_with_secrets_redacted(
    spark, tmp_path, is_empty
):
    clean_texts = {
        1: generate_text(1),
        2: generate_text(2, 5000),
        None: generate_text(3),
    }
    dirty_rows = [
        (4, generate_text(4)),
        (5, TEXT_WITH_SECRET),
        (6, None),
        (7, "spam " * 50),
        (8, generate_text(1)),
        (9, clean_texts[2] + " more"),
    ]
    rows = (
        [] if is_empty else [*clean_texts.items(), (1, generate_text(1)), *dirty_rows]
    )
    packed = {}
    for piece in (
        corpus_pipeline.run(spark, write_data_dir(tmp_path, rows))
        .orderBy("start")
        .collect()
    ):
        packed[piece.doc_id] = packed.get(piece.doc_id, b"") + piece.ids
    expected_texts = (
        {} if is_empty else {**clean_texts, 5: generate_text(5) + " [REDACTED] here"}
    )
    assert packed == {
        doc_id: brute_force.ids_to_bytes(brute_force.token_ids(text))
        for doc_id, text in expected_texts.items()
    }


def test_interrupted_run_resumes_after_last_committed_stage(
    spark, tmp_path, folder, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs, data_dir: docs.filter(condition)

    def raise_interrupted(spark, docs, data_dir):
        raise InterruptedError

    data_dir = write_data_dir(tmp_path, [(i, generate_text(i)) for i in range(5)])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id > 0")), ("second", raise_interrupted)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_stages(data_dir, folder)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", raise_interrupted), ("second", make_filter_stage("doc_id < 3"))],
    )
    assert corpus_pipeline.run_stages(data_dir, TableFolder(spark, folder.root)) == {
        "first": 4,
        "second": 2,
    }
    with pytest.raises(SettingsError, match="holds the stages of"):
        corpus_pipeline.run_stages(f"{data_dir}/other", folder)
