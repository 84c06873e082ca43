"""Count SentencePiece tokens without encoding whole documents.

No piece spans a word and its trailing spaces, or crosses a line break. Text can therefore be split into
*pre-tokens* whose token counts sum to the total, and only distinct pre-tokens need to be encoded.
"""

import functools
import itertools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripmill.errors import SettingsError
from tripmill.functions.expressions import named
from tripmill.llm.arrays import (
    TextParts,
    to_binary_array,
    count_pairs,
    get_bytes_and_offsets,
)
from tripmill.llm.tasks import split_batches, select_id_and_text, map_batches
from tripmill.operators.joins import join_lookup
from tripmill.storage.workspace import checkpoint

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_BATCH_BYTES = 8 << 20
_COUNT_BATCH_SIZE = 4096
# Longer pre-tokens rarely repeat, so they are counted map-side and never broadcast or shuffled.
_MAX_SHARED_PRE_TOKEN_BYTES = 64
_TERMS_SCHEMA = (
    "doc_id bigint, variant bigint, pre_token string, frequency bigint, n_bytes bigint"
)
_DOCUMENT_KEY = ["doc_id", "variant"]


def count_tokens(
    documents: DataFrame,
    model_file: str | Path,
    max_common_pre_tokens: int = 250_000,
    scouted_documents: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (excluding BOS/EOS) and ``n_rows`` for each document.

    Each document's pre-token frequencies are joined to the piece count of each distinct pre-token. The
    ``max_common_pre_tokens`` most frequent would be hot keys, so their counts are broadcast and only the
    rest are shuffled. Common pre-tokens are identified from a sample of about ``scouted_documents``
    documents; the sample never affects the counts.

    Null or empty text has no tokens. Different texts with a duplicate or null id are counted separately.
    Rows with identical id and text are collapsed into one, with their count in ``n_rows``. Models that
    normalize text, or whose pieces span word boundaries, raise ``SettingsError``.
    """
    sc = documents.sparkSession.sparkContext
    definition = Path(model_file).read_bytes()
    _load_piece_model(definition).require_separable()
    model_bc = sc.broadcast(definition)
    texts = select_id_and_text(documents)
    common_bc = sc.broadcast(
        _count_common_pre_tokens(
            texts, model_bc, max_common_pre_tokens, scouted_documents
        )
    )

    def join_common(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield a map-side subtotal row for each document, plus one row for each of its rare pre-tokens."""
        model, (common_tokens, common_counts) = (
            _load_piece_model(model_bc.value),
            common_bc.value,
        )
        for batch in split_batches(batches, _BATCH_BYTES):
            pre_tokens = model.pre_tokens(batch["text"])
            distinct = pre_tokens.values.dictionary_encode()
            text_indices, token_indices, frequencies = count_pairs(
                pre_tokens.text_nos, distinct.indices.to_numpy()
            )
            counts = (
                common_counts.take(pc.index_in(distinct.dictionary, common_tokens))
                .fill_null(0)
                .to_numpy()
                .copy()
            )
            is_long = (
                pc.binary_length(distinct.dictionary).to_numpy()
                > _MAX_SHARED_PRE_TOKEN_BYTES
            )
            counts[is_long] = model.count(distinct.dictionary.filter(is_long))
            subtotals = np.bincount(
                text_indices, frequencies * counts[token_indices], len(batch)
            ).astype(np.int64)
            keys = batch.select(_DOCUMENT_KEY)
            yield [
                *keys.columns,
                pa.nulls(len(batch)),
                subtotals,
                pc.binary_length(batch["text"]),
            ]
            rare_indices = np.flatnonzero(counts[token_indices] == 0)
            rare_tokens = distinct.dictionary.take(token_indices[rare_indices])
            yield [
                *keys.take(text_indices[rare_indices]).columns,
                rare_tokens,
                frequencies[rare_indices],
                pa.nulls(len(rare_indices)),
            ]

    def join_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Count tokens in batches sorted by pre-token. Subtotal rows are already token counts, so have weight 1."""
        model = _load_piece_model(model_bc.value)
        for batch in batches:
            distinct = batch["pre_token"].dictionary_encode()
            counts = (
                pa.array(model.count(distinct.dictionary))
                .take(distinct.indices)
                .fill_null(1)
            )
            yield [
                *batch.select([*_DOCUMENT_KEY, "n_bytes"]).columns,
                pc.multiply(batch["frequency"], counts),
            ]

    terms = map_batches(_with_variants(texts), join_common, _TERMS_SCHEMA)
    # Subtotal rows can go to any partition. Salt them with the partition id to avoid skew from duplicate documents.
    partition_key = F.expr(
        "nvl2(pre_token, hash(pre_token), hash(doc_id, variant, spark_partition_id()))"
    )
    sorted_terms = terms.repartition(partition_key).sortWithinPartitions("pre_token")
    aggregates = named(
        n_bytes="max(n_bytes)",
        n_tokens="sum(n_tokens) DIV count(n_bytes)",
        n_rows="count(n_bytes)",
    )
    return (
        map_batches(
            sorted_terms,
            join_rare,
            "doc_id bigint, variant bigint, n_bytes bigint, n_tokens bigint",
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(*aggregates)
        .drop("variant")
    )


def _with_variants(texts: DataFrame) -> DataFrame:
    """Add ``variant``, a text hash that disambiguates duplicate ids. It is null for unique ids to save space."""
    duplicate_ids = checkpoint(
        texts.groupBy("doc_id").agg(*named(n_rows="count(*)")).filter("n_rows > 1")
    )
    joined = join_lookup(texts, duplicate_ids, ["doc_id"], "left", few_match=True)
    return joined.selectExpr(
        "doc_id", "nvl2(n_rows, xxhash64(text), NULL) AS variant", "text"
    )


def _count_common_pre_tokens(
    texts: DataFrame, model_bc: Broadcast, limit: int, sample_size: int
) -> tuple[pa.Array, pa.Array]:
    """Return the top ``limit`` short pre-tokens that repeat in a sample of documents, and their piece counts."""

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, _BATCH_BYTES):
            yield _load_piece_model(model_bc.value).pre_tokens(
                batch["text"]
            ).values.value_counts().flatten()

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                *batch.columns,
                _load_piece_model(model_bc.value).count(batch["pre_token"]),
            ]

    sample = texts.sample(sample_size / max(texts.count(), sample_size, 1), seed=0)
    repeated_pre_tokens = (
        map_batches(sample, count_frequencies, "pre_token string, frequency bigint")
        .filter(f"octet_length(pre_token) <= {_MAX_SHARED_PRE_TOKEN_BYTES}")
        .groupBy("pre_token")
        .agg(*named(frequency="sum(frequency)"))
        .filter("frequency > 1")
    )
    piece_counts = map_batches(
        repeated_pre_tokens,
        add_piece_counts,
        "pre_token string, frequency bigint, n_pieces bigint",
    )
    most_common = piece_counts.orderBy(F.desc("frequency")).limit(limit).toArrow()
    return (
        most_common["pre_token"].combine_chunks(),
        most_common["n_pieces"].combine_chunks(),
    )


class _PieceModel:
    """SentencePiece wrapper that splits text into pre-tokens and counts their pieces as they would encode mid-text."""

    def __init__(self, definition: bytes):
        self._processor = SentencePieceProcessor(model_proto=definition)
        self._leads_with_space = self._processor.normalize("a") != "a"
        self._line_break_pieces = len(self._processor.encode("\n"))

    def require_separable(self) -> None:
        probe = " A  ﬁ\t\n"
        preserves_text = (
            self._processor.normalize(probe).replace(_SPACE_MARKER, " ").endswith(probe)
        )
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        cross_boundary_pattern = re.compile(
            f"[^{_SPACE_MARKER}]{_SPACE_MARKER}|.\n|\n.", re.DOTALL
        )
        if not preserves_text or any(map(cross_boundary_pattern.search, pieces)):
            raise SettingsError(
                "this model's token counts cannot be added up from those of single words"
            )

    def pre_tokens(self, texts: pa.Array) -> TextParts:
        """Split texts into pre-tokens: a newline, or any spaces followed by any non-space, non-newline characters."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
        if self._leads_with_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        data, offsets = get_bytes_and_offsets(texts)
        is_space = data == ord(" ")
        is_newline = data == ord("\n")
        is_start = np.append(is_newline, True)
        is_start[1:-1] |= is_newline[:-1] | (is_space[1:] & ~is_space[:-1])
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        return TextParts(
            to_binary_array(data, np.diff(starts)).view(pa.string()), text_indices
        )

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the pieces in each pre-token. A newline is prepended to absorb the model's dummy prefix space."""
        prefixed = ("\n" + pre_token for pre_token in pre_tokens.to_pylist())
        batches = itertools.batched(prefixed, _COUNT_BATCH_SIZE)
        counts = (
            len(ids)
            for batch in batches
            for ids in self._processor.encode(list(batch), num_threads=1)
        )
        return np.fromiter(counts, np.int64, len(pre_tokens)) - self._line_break_pieces


@functools.lru_cache(maxsize=1)
def _load_piece_model(definition: bytes) -> _PieceModel:
    return _PieceModel(definition)
