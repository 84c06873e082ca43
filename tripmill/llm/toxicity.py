"""Score toxicity with a linear classifier over character n-grams.

Each n-gram's log-scaled count is multiplied by its naive Bayes log-count ratio before a logistic regression
is fitted (Wang and Manning, "Baselines and bigrams", 2012). The ratios let rare but discriminative n-grams
take large weights, and subword n-grams also capture inflections and words attached to symbols.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import double, named
from tripmill.llm.arrays import count_pairs, group_by_text, lengths_to_offsets
from tripmill.llm.logistic import fit_logistic, sigmoid
from tripmill.llm.tasks import split_batches, select_id_and_text, map_batches, map_texts
from tripmill.operators.joins import join_lookup
from tripmill.storage.workspace import checkpoint

_BATCH_BYTES = 256 << 10
_PASSAGE_CHARS, _PASSAGE_OVERLAP = 4096, 256
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Sentinel bucket counted once per document, so it holds the document total for each class.
_TOTAL_COUNT_BUCKET = -1


@dataclass(frozen=True)
class NGrams:
    """Character n-grams of the given ``sizes``, lowercased and hashed into ``2 ** hash_bits`` buckets."""

    sizes: Sequence[int] = (3, 4, 5, 6)
    hash_bits: int = 22

    def count(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of text index, bucket and count, optionally filtered by ``bucket_mask``."""
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
        code_points = np.frombuffer(
            "".join(padded.to_pylist()).replace("\n", " ").encode("utf-32-le"), "<u4"
        )
        ends = np.cumsum(pc.utf8_length(padded).to_numpy())
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(ends, prepend=0)
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        text_index_chunks = []
        bucket_chunks = []
        for size in range(1, max(self.sizes) + 1):
            hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
            if size in self.sizes:
                buckets = hashes >> (32 - self.hash_bits)
                starts = (
                    np.arange(len(buckets))
                    if bucket_mask is None
                    else np.flatnonzero(bucket_mask.take(buckets))
                )
                starts = starts[starts + size <= ends[text_indices[starts]]]
                text_index_chunks.append(text_indices[starts])
                bucket_chunks.append(buckets[starts])
        return count_pairs(
            np.concatenate(text_index_chunks), np.concatenate(bucket_chunks)
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    N-grams are counted in all labelled documents. Those with a log-count ratio of at least ``min_ratio``
    and a G statistic of at least ``min_evidence`` are ranked by G, and the top ``max_features`` are selected.
    Only indicators of toxicity become features, so benign padding cannot outweigh them. The weights are fitted
    with an L2 ``penalty`` on a deduplicated, hash-based sample of at most ``max_fit_documents`` texts,
    or fewer if they would contain much more than ``max_fit_values`` feature values.
    """

    ngrams: NGrams = NGrams()
    smoothing: float = 1.0
    min_ratio: float = 1.0
    # Critical value of the G statistic at p = 0.001.
    min_evidence: float = 10.83
    max_features: int = 4096
    max_fit_documents: int = 30_000
    max_fit_values: int = 3_000_000
    penalty: float = 10.0


DEFAULT_TRAINING = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier holding sorted feature ``buckets`` with their log-count ratios and fitted weights."""

    ngrams: NGrams
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(
        self, documents: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``passthrough_cols`` and a ``score`` from 0 to 1 for each row, based only on its text.

        A long text gets the maximum score of its overlapping passages, so incidental n-gram matches do not
        accumulate with length. Null or empty text matches no features. No shuffle is required.
        """
        return map_texts(
            documents, self._scores, "score double", passthrough_cols, _BATCH_BYTES
        )

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as parallel arrays of text index, feature index and scaled value."""
        text_indices, buckets, counts = self.ngrams.count(texts, self._wanted)
        feature_indices = np.searchsorted(self.buckets, buckets)
        return (
            text_indices,
            feature_indices,
            np.log2(1 + counts) * self.ratios[feature_indices],
        )

    def _scores(self, texts: pa.Array) -> list[np.ndarray]:
        passages_by_text = list(map(_split_passages, texts.to_pylist()))
        passages = pa.array(
            [passage for text_passages in passages_by_text for passage in text_passages]
        )
        passage_indices, feature_indices, values = self.features(passages)
        logits = self.intercept + np.bincount(
            passage_indices, self.weights[feature_indices] * values, len(passages)
        )
        return [
            sigmoid(
                np.maximum.reduceat(
                    logits, lengths_to_offsets(list(map(len, passages_by_text)))[:-1]
                )
            )
        ]

    @functools.cached_property
    def _wanted(self) -> np.ndarray:
        return np.bincount(self.buckets, minlength=1 << self.ngrams.hash_bits) > 0


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Duplicate documents
    all count towards the ratios. With one class only, all texts score towards it; with no labels, all score 0.5.
    """
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    deduped_labels = checkpoint(
        valid_labels.groupBy("doc_id").agg(*named(toxic="max(toxic)"))
    )
    examples = join_lookup(
        select_id_and_text(documents).dropna(),
        deduped_labels,
        ["doc_id"],
        few_match=True,
    )
    buckets, ratios = _select_ngram_features(examples, config)
    nb_model = ToxicityModel(config.ngrams, buckets, ratios, np.ones(len(buckets)), 0.0)
    sample = _collect_training_sample(
        examples, deduped_labels.row_count, nb_model, config
    )
    features, values = (
        sample[name].combine_chunks() for name in ("features", "values")
    )
    coo_arrays = (
        arr.to_numpy()
        for arr in (
            pc.list_parent_indices(features),
            features.flatten(),
            values.flatten(),
        )
    )
    weights, intercept = fit_logistic(
        *coo_arrays, sample["toxic"].to_numpy(), len(buckets), config.penalty
    )
    return ToxicityModel(config.ngrams, buckets, ratios, weights, intercept)


def _split_passages(text: str) -> list[str]:
    starts = range(
        0, max(len(text) - _PASSAGE_OVERLAP, 1), _PASSAGE_CHARS - _PASSAGE_OVERLAP
    )
    return [text[start : start + _PASSAGE_CHARS] for start in starts]


def _collect_training_sample(
    examples: DataFrame, label_count: int, model: ToxicityModel, config: TrainingConfig
) -> pa.Table:
    """Collect the ``toxic`` label, ``features`` and ``values`` for a bounded, deduplicated sample of examples."""

    def featurize(texts: pa.Array) -> list[pa.Array]:
        text_indices, *feature_arrays = model.features(texts)
        return [
            group_by_text(text_indices, pa.array(arr), len(texts))
            for arr in feature_arrays
        ]

    sampled = examples.selectExpr("*", "xxhash64(text, toxic) AS draw")
    if label_count > config.max_fit_documents:
        sampled = sampled.filter(
            f"pmod(draw, {label_count}) < {config.max_fit_documents}"
        )
    featurized = map_texts(
        sampled,
        featurize,
        "features array<int>, values array<float>",
        ["draw", "toxic"],
        _BATCH_BYTES,
    )
    deduped = checkpoint(
        featurized.dropDuplicates(["draw"]),
        values="greatest(sum(array_size(features)), 1)",
    )
    row_budget = deduped.row_count * config.max_fit_values // deduped.figures["values"]
    return (
        deduped.frame.orderBy("draw")
        .limit(min(config.max_fit_documents, row_budget))
        .toArrow()
    )


def _select_ngram_features(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by G-test and return their sorted buckets and log-count ratios."""
    partial_counts = map_batches(
        examples,
        functools.partial(_count_document_frequencies, config.ngrams),
        "bucket int, clean bigint, toxic bigint",
    )
    counts = checkpoint(
        partial_counts.groupBy("bucket").agg(
            *named(clean="sum(clean)", toxic="sum(toxic)")
        ),
        **{
            label: f"coalesce(max(if(bucket = {_TOTAL_COUNT_BUCKET}, {label}, 0)), 0)"
            for label in ("clean", "toxic")
        },
    )
    n_clean, n_toxic, smoothing = map(
        double, (counts.figures["clean"], counts.figures["toxic"], config.smoothing)
    )

    def sum_xlogx(*exprs: str) -> str:
        return (
            "("
            + " + ".join(f"coalesce(({expr}) * ln({expr}), 0)" for expr in exprs)
            + ")"
        )

    joint_term = sum_xlogx(
        "clean",
        "toxic",
        f"{n_clean} - clean",
        f"{n_toxic} - toxic",
        f"{n_clean} + {n_toxic}",
    )
    marginal_term = sum_xlogx(
        n_clean, n_toxic, "clean + toxic", f"{n_clean} + {n_toxic} - clean - toxic"
    )
    toxic_rate, clean_rate = (
        f"(({label} + {smoothing}) / ({total} + 2 * {smoothing}))"
        for label, total in (("toxic", n_toxic), ("clean", n_clean))
    )
    selected = (
        counts.frame.filter(f"bucket <> {_TOTAL_COUNT_BUCKET}")
        .selectExpr(
            "bucket",
            f"2 * ({joint_term} - {marginal_term}) AS evidence",
            f"ln({toxic_rate} / {clean_rate}) AS ratio",
        )
        .filter(
            f"evidence >= {double(config.min_evidence)} AND ratio >= {double(config.min_ratio)}"
        )
        .orderBy(F.desc("evidence"), "bucket")
        .limit(config.max_features)
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _count_document_frequencies(
    ngrams: NGrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield each bucket's clean and toxic document frequencies within one partition."""
    counts = np.zeros((2, 1 + (1 << ngrams.hash_bits)), np.int32)
    for batch in split_batches(batches, _BATCH_BYTES):
        labels = batch["toxic"].to_numpy()
        text_indices, buckets, _ = ngrams.count(batch["text"])
        for label in (0, 1):
            counts[label, 0] += np.count_nonzero(labels == label)
            np.add.at(
                counts[label, 1:], buckets[labels[text_indices] == label], np.int32(1)
            )
    nonzero_indices = np.flatnonzero(counts.any(axis=0))
    yield [nonzero_indices + _TOTAL_COUNT_BUCKET, *counts[:, nonzero_indices]]
