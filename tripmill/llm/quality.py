"""Filter out documents that are outliers for their language and source.

Typical values vary by group: a forum has more symbols than a newspaper, and German has longer words than
English. Each signal is therefore checked against Tukey fences from its group's quartiles, not a fixed threshold.
"""

import functools
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmill.functions.expressions import (
    array,
    double,
    literal,
    named,
    quoted,
    struct,
    with_columns,
)
from tripmill.llm import sketches
from tripmill.llm.arrays import (
    TextParts,
    count_pairs,
    flatten,
    get_bytes_and_offsets,
    split_words,
)
from tripmill.llm.tasks import WRAPPED_COLUMNS, map_texts, unwrap_rows, wrap_rows
from tripmill.operators.joins import join_lookup, join_null_safe
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 5
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_echoes",
)
# Signal name used to sketch document length alongside the quality signals.
_LENGTH_SIGNAL = "_length"


@dataclass(frozen=True)
class Signal:
    """A SQL metric over the counts from ``compute_quality_metrics``, flagged when high and optionally when low.

    ``least_spread`` is a floor on the interquartile range (IQR), so that a homogeneous group does not reject
    every small deviation. A per-word mean (``over_words``) has higher variance in short texts, so below the
    group's median length the IQR is scaled by the square root of median length over document length.
    """

    name: str
    value: str
    least_spread: float
    bad_when_low: bool = False
    over_words: bool = True


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.1, bad_when_low=True),
    Signal("symbols", "n_symbols / n_words", 0.005),
    Signal("capitals", "n_capitals / word_chars", 0.002),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.15, over_words=False),
    Signal("echoes", "n_echoes / n_words", 0.005),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. Fences lie ``fence_spreads`` IQRs beyond the quartiles of a document's group.

    A group with fewer than ``min_group_size`` documents falls back to the quartiles of the next coarser group,
    dropping the last ``group_by`` column each time, up to the whole corpus. In any group, a document fails if it
    has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them are in repeated n-grams.
    """

    group_by: Sequence[str] = ("lang", "source")
    signals: Sequence[Signal] = SIGNALS
    fence_spreads: float = 3.0
    min_group_size: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id``, group, ``compute_quality_metrics`` counts and ``apply_fences`` result.

    Texts are read once, and only their counts are checkpointed. Null is a valid group key. Duplicate
    rows are each counted and evaluated, and a value exactly on a fence passes.
    """
    metrics_df = checkpoint(
        compute_quality_metrics(documents, ["doc_id", *rules.group_by])
    ).frame
    return apply_fences(
        metrics_df, fit_fences(sketch_signals(metrics_df, rules), rules), rules
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns.

    Metrics are computed twice, once for the sketches and once to apply the fences, to avoid shuffling the texts.
    """
    fences = fit_fences(
        sketch_signals(compute_quality_metrics(documents, rules.group_by), rules), rules
    )
    metrics_df = compute_quality_metrics(
        wrap_rows(documents, *rules.group_by), [*rules.group_by, *WRAPPED_COLUMNS]
    )
    return unwrap_rows(
        apply_fences(metrics_df, fences, rules).filter("kept"), documents.columns
    )


def compute_quality_metrics(
    documents: DataFrame, passthrough_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``passthrough_columns`` and the following counts for each row, all 0 for a null or empty text.

    ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_capitals`` (A-Z), ``n_lines`` (lines with a word), ``n_dup_lines`` (those that duplicate an
    earlier line), ``n_repeat_words`` (words in a 5-gram that occurs more than once) and
    ``n_echoes`` (words equal to the previous word).
    """
    return map_texts(
        documents,
        _compute_counts,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        passthrough_columns,
    )


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Build per-group quantile sketches of each ``signal`` and of document length, skipping documents with no words."""
    signal_exprs = {signal.name: signal.value for signal in rules.signals} | {
        _LENGTH_SIGNAL: "n_words"
    }
    values_expr = array(
        struct(signal=literal(name), value=f"double({expr})")
        for name, expr in signal_exprs.items()
    )
    values_df = metrics.filter("n_words > 0").selectExpr(
        *rules.group_by, f"inline({values_expr})"
    )
    return sketches.sketch(values_df, [*rules.group_by, "signal"], "value")


def fit_fences(
    signal_sketches: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> MaterializedDataFrame:
    """Return one row per group, with each sketch's ``lower``, ``median`` and ``upper`` quartiles in ``fences``.

    The input may be a union of sketches from several batches of documents.
    """
    sketches_df = checkpoint(signal_sketches).frame
    depths = range(len(rules.group_by), -1, -1)

    def estimate_quartiles(depth: int) -> DataFrame:
        keys = [*rules.group_by[:depth], "signal"]
        meets_min_size = f"n >= {rules.min_group_size if depth else 0}"
        quartiles_df = sketches.estimate_quantiles(
            sketches_df, keys, {"lower": 0.25, "median": 0.5, "upper": 0.75}
        )
        return quartiles_df.selectExpr(
            *keys,
            f"if({meets_min_size}, struct(lower, median, upper), NULL) AS quartiles_{depth}",
        )

    def build_quartiles_expr(signal_name: str) -> str:
        return f"first(struct(lower, median, upper)) FILTER (WHERE signal = {literal(signal_name)})"

    rollup_df = functools.reduce(
        lambda acc, depth: join_null_safe(
            acc, estimate_quartiles(depth), [*rules.group_by[:depth], "signal"]
        ),
        depths[1:],
        estimate_quartiles(depths[0]),
    )
    finest_quartiles_expr = f"inline(array(coalesce({', '.join(f'quartiles_{depth}' for depth in depths)})))"
    fences_expr = struct(
        **{
            name: build_quartiles_expr(name)
            for name in (_LENGTH_SIGNAL, *(signal.name for signal in rules.signals))
        }
    )
    resolved_df = rollup_df.selectExpr(*rules.group_by, "signal", finest_quartiles_expr)
    return checkpoint(
        resolved_df.groupBy(*rules.group_by).agg(*named(fences=fences_expr))
    )


def apply_fences(
    metrics: DataFrame,
    fences: MaterializedDataFrame,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (the signals outside their fences) and ``kept`` (passes both checks).

    Groups missing from ``fences`` are checked against the base rules only.
    """

    def build_outlier_expr(signal: Signal) -> str:
        q1, q3 = (
            f"fences.{quoted(signal.name)}.{quartile}"
            for quartile in ("lower", "upper")
        )
        margin = f"{double(rules.fence_spreads)} * greatest({q3} - {q1}, {double(signal.least_spread)})"
        if signal.over_words:
            margin += f" * sqrt(greatest(1d, fences.{_LENGTH_SIGNAL}.median / n_words))"
        lower_bound = f"{q1} - {margin}" if signal.bad_when_low else "0d"
        return f"if({signal.value} NOT BETWEEN {lower_bound} AND {q3} + {margin}, {literal(signal.name)}, NULL)"

    check_exprs = {
        "base_failed": f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        "outliers": f"if(n_words > 0, array_compact({array(map(build_outlier_expr, rules.signals))}), array())",
    }
    flagged_df = with_columns(
        join_lookup(metrics, fences, rules.group_by, "left"), check_exprs
    ).drop("fences")
    return with_columns(
        flagged_df, {"kept": "NOT base_failed AND array_size(outliers) = 0"}
    )


def _compute_counts(texts: pa.Array) -> list[np.ndarray]:
    def sum_by_text(
        text_nos: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_nos, weights, len(texts)).astype(np.int64)

    def count_characters(characters: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))

    data, offsets = get_bytes_and_offsets(texts)
    words = split_words(texts)
    lines = flatten(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.values).to_numpy(zero_copy_only=False)
    line_text_nos, _, line_counts = count_pairs(
        lines.text_nos[has_word], _factorize(lines.values)[has_word]
    )
    word_codes = _factorize(words.values)
    is_consecutive_repeat = (np.diff(word_codes) == 0) & (np.diff(words.text_nos) == 0)
    return [
        sum_by_text(words.text_nos),
        sum_by_text(words.text_nos, pc.utf8_length(words.values).to_numpy()),
        count_characters(_SYMBOLS),
        sum_by_text(line_text_nos, line_counts - 1),
        sum_by_text(words.text_nos[_in_repeated_window(words, word_codes)]),
        sum_by_text(line_text_nos, line_counts),
        count_characters(string.ascii_uppercase),
        sum_by_text(words.text_nos[1:][is_consecutive_repeat]),
    ]


def _in_repeated_window(words: TextParts, word_codes: np.ndarray) -> np.ndarray:
    """Flag words in n-grams repeated within a text, extending prefixes word by word and pruning unique ones."""
    starts = np.flatnonzero(
        words.text_nos[: 1 - _REPEAT_WINDOW] == words.text_nos[_REPEAT_WINDOW - 1 :]
    )
    prefix_codes = words.text_nos[starts]
    for offset in range(_REPEAT_WINDOW):
        prefix_codes = _factorize(
            pa.array(prefix_codes.astype(np.int64) << 32 | word_codes[starts + offset])
        )
        is_repeated = np.bincount(prefix_codes)[prefix_codes] > 1
        starts = starts[is_repeated]
        prefix_codes = prefix_codes[is_repeated]
    word_mask = np.zeros(len(word_codes), bool)
    for offset in range(_REPEAT_WINDOW):
        word_mask[starts + offset] = True
    return word_mask


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy()
