"""Test the toxicity classifier on unseen texts and with missing, invalid or conflicting labels."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import frame
from tripmill.llm import queries
from tripmill.llm.logistic import fit_logistic, sigmoid
from tripmill.llm.toxicity import NGrams, TrainingConfig, train_toxicity
from tripmill.sources.tables import table_path

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Placeholder for a real toxic term.
TOXIC_WORD = "quux"


@pytest.fixture(scope="module")
def model(spark, with_clashing_columns):
    rows = [
        (doc_id, f"{generate_text(doc_id)} {TOXIC_WORD * (doc_id % 4 == 0)}")
        for doc_id in range(200)
    ] + [(None, TOXIC_WORD), (200, None)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (1, None),
        (None, 0),
        (999, 1),
        (200, 7),
    ]
    train_df = with_clashing_columns(documents(spark, rows))
    return train_toxicity(
        train_df,
        frame(spark, LABELS_SCHEMA, labels),
        TrainingConfig(max_fit_documents=120),
    )


def test_character_ngrams_do_not_cross_text_boundaries():
    ngrams = NGrams(sizes=(2, 3))
    text_indices, buckets, counts = ngrams.count(pa.array(["Éa", "", "éA", "aaaa"]))
    assert np.bincount(text_indices).tolist() == [5, 1, 5, 6] and np.bincount(
        text_indices, counts
    ).tolist() == [5, 1, 5, 9]
    assert buckets[text_indices == 0].tolist() == buckets[text_indices == 2].tolist()


def test_fit_logistic_converges_to_zero_gradient():
    rng = np.random.default_rng(1)
    features = (rng.random((300, 8)) < 0.3) * rng.normal(0, 2, (300, 8))
    labels = (rng.random(300) < sigmoid(features.sum(axis=1))).astype(int)
    weights, intercept = fit_logistic(
        *features.nonzero(), features[features != 0], labels, width=8, penalty=1.0
    )
    residuals = sigmoid(features @ weights + intercept) - labels
    assert residuals @ features + weights == pytest.approx(0, abs=0.05)


def test_log_count_ratios_use_all_labelled_documents(model):
    assert model.ratios.max() == pytest.approx(math.log((51 / 52) / (1 / 152)))


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_text(500, 90_000) + f" {TOXIC_WORD.upper()}!!"),
            (2, generate_text(501)),
            (3, TOXIC_WORD),
        ],
    )
    assert {row.doc_id: row.score > 0.5 for row in model.score(docs_df).collect()} == {
        1: True,
        2: False,
        3: True,
    }


def test_edge_case_rows_score_as_non_toxic(model, odd_documents, no_documents):
    scores = [row.score for row in model.score(odd_documents).collect()]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 < score < 0.5 for score in scores
    )
    assert model.score(no_documents).collect() == []


@pytest.mark.parametrize(
    ("labels", "side"), [([], 0), ([(4, 1), (7, 1)], 1)], ids=["no labels", "one class"]
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, odd_documents, labels, side
):
    scored_df = train_toxicity(
        odd_documents, frame(spark, LABELS_SCHEMA, labels)
    ).score(odd_documents)
    (score,) = {row.score for row in scored_df.collect()}
    assert np.sign(score - 0.5) == side


def test_toxicity_scores_have_high_precision_and_recall_on_holdout_set(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    scores_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores_by_id.items()
    )
    labels = pq.read_table(table_path(data_dir, "labels")).to_pylist()
    pairs = [
        (row.predicted, label["toxic"])
        for label in labels
        if (row := scores_by_id[label["doc_id"]]).held_out
    ]
    true_pos = pairs.count((1, 1))
    false_neg = pairs.count((0, 1))
    false_pos = pairs.count((1, 0))
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.9
    )
