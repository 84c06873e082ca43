"""Tests for quality counts, mergeable quantile sketches and per-group outlier thresholds."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
)
from tripmill.llm import queries, sketches
from tripmill.llm.quality import drop_low_quality, evaluate_quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_edge_case_counts_match_brute_force(odd_documents):
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text))
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        evaluate_quality(odd_documents).select("doc_id", *COUNT_COLUMNS).collect(),
        expected,
    )


def test_merged_partial_sketches_equal_full_sketch(spark):
    rng = random.Random(1)
    values = [0.0] * 150 + [rng.lognormvariate(0, 3) for _ in range(850)]
    df = frame(
        spark,
        "key int, part int, x double",
        [(1, i % 3, x) for i, x in enumerate([*values, None])],
    )
    partial_sketches_df = sketches.sketch(df, ["key", "part"], "x")
    assert collect_sorted_tuples(
        sketches.merge(partial_sketches_df, ["key"])
    ) == collect_sorted_tuples(sketches.sketch(df, ["key"], "x"))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    ((_, count, *estimates),) = sketches.estimate_quantiles(
        partial_sketches_df, ["key"], probabilities
    ).collect()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 1000 and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_outlier_thresholds_use_own_group_or_fall_back_to_broader_group(spark):
    def make_table_text(seed):
        return generate_text(seed).replace(" ", "| ")

    rows = [(i, generate_text(i), "en", "news") for i in range(250)]
    rows += [(i, make_table_text(i), "en", None) for i in range(250, 310)]
    rows += [(i, make_table_text(i), "de", "tables") for i in range(310, 320)]
    rows += [
        (900, make_table_text(900), "en", "news"),
        (901, make_table_text(901), "en", "tiny"),
        (902, generate_text(902).upper()),
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    expected = {
        **dict.fromkeys([*range(310, 320), 900, 901], ["symbols"]),
        902: ["capitals"],
    }
    assert dict(rejected_df.select("doc_id", "outliers").collect()) == expected


def test_outlier_thresholds_depend_on_group_spread_and_text_length(spark):
    def make_capitalized_text(seed, n_capitalized, n_words=200):
        words = generate_text(seed, n_words).split()
        return " ".join(
            [*map(str.capitalize, words[:n_capitalized]), *words[n_capitalized:]]
        )

    rows = [(i, make_capitalized_text(i, 25 + i % 10), "en", "even") for i in range(60)]
    rows += [
        (100 + i, make_capitalized_text(i, i % 40), "en", "varied") for i in range(80)
    ]
    rows += [
        (900, make_capitalized_text(1, 70), "en", "even"),
        (901, make_capitalized_text(1, 70), "en", "varied"),
    ]
    rows += [(902, make_capitalized_text(1, 7, 20), "en", "even")]
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert collect_sorted_tuples(rejected_df, "doc_id", "outliers") == [
        (900, ["capitals"])
    ]


def test_rejects_short_texts_with_stray_symbols_or_repeated_words(spark):
    # The corrupted texts are synthetic.
    rows = [(i, generate_text(i)) for i in range(60)]
    rows += [
        (900, f"| {generate_text(900, 15)} |"),
        (901, " ".join(f"{word} {word}" for word in generate_text(901, 8).split())),
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert collect_sorted_tuples(rejected_df, "doc_id", "outliers") == [
        (900, ["symbols"]),
        (901, ["echoes"]),
    ]


def test_base_rules_accept_values_exactly_at_thresholds(spark):
    repeat_template = "a b c d e {} a b c d e"
    rows = [
        (1, generate_text(1, 9)),
        (2, generate_text(2, 10)),
        (3, repeat_template.format(generate_text(3, 40))),
        (4, repeat_template.format(generate_text(4, 39))),
    ]
    actual = collect_sorted_tuples(
        evaluate_quality(documents(spark, rows)), "doc_id", "base_failed", "kept"
    )
    assert actual == [
        (1, True, False),
        (2, False, True),
        (3, False, True),
        (4, True, False),
    ]


def test_drops_rejected_rows_and_preserves_schema(odd_documents, any_size):
    filtered_df = drop_low_quality(odd_documents)
    assert filtered_df.dtypes == odd_documents.dtypes
    assert_same_rows(
        filtered_df.collect(),
        odd_documents.filter("doc_id IS NULL OR doc_id IN (-10, 7, 8, 11)").collect(),
    )


def test_empty_input_returns_no_rows_and_text_is_not_shuffled(no_documents):
    filtered_df = drop_low_quality(no_documents)
    assert (
        "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
        and filtered_df.collect() == []
    )


def test_report_matches_brute_force_and_agrees_with_labels(spark, data_dir, table):
    actual = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    for doc_id, text in table("documents", "doc_id", "text"):
        n_words, *_, n_repeat_words = counts = brute_force.compute_quality_counts(text)
        assert actual[doc_id][1:7] == (
            *counts,
            n_words < 10 or 100 * n_repeat_words > 20 * n_words,
        )
    labeled_rows = [
        (actual[doc_id], is_good)
        for doc_id, is_good in table("labels", "doc_id", "quality")
    ]
    assert (
        np.mean(
            [
                row.kept
                for row, is_good in labeled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for row, is_good in labeled_rows if not is_good]) < 0.05
