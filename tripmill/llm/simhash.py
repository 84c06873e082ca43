"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

import functools
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tripmill.errors import SettingsError
from tripmill.functions.expressions import named, with_columns
from tripmill.llm.hamming_trie import find_spanning_edges
from tripmill.llm.tasks import map_texts
from tripmill.operators.components import connected_components
from tripmill.operators.joins import join_lookup
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

# Small enough that the per-bit counts of a batch fit in a uint16.
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_ROW_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match if their fingerprints are within Hamming distance ``max_distance``.

    ``subtrie_size`` limits the number of fingerprints per task and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    subtrie_size: int = 1 << 15

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.subtrie_size) < 1 or self.max_distance < 0:
            raise SettingsError(
                f"sizes must be positive and the distance must not be negative: {self}"
            )


DEFAULT_SIMHASH = SimHashConfig()


def fingerprint_texts(
    documents: DataFrame,
    simhash: SimHashConfig = DEFAULT_SIMHASH,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_columns`` and the 64-bit ``fingerprint``, as a long, for every row.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in the XXH64 hash
    of more than half the shingles, including duplicates. Text shorter than the shingle size forms a
    single shingle; null text or text without words has fingerprint 0.
    """
    return map_texts(
        documents,
        functools.partial(_compute_fingerprints, simhash),
        "fingerprint bigint",
        keep_columns,
    )


def find_near_duplicate_groups(
    documents: DataFrame, simhash: SimHashConfig = DEFAULT_SIMHASH
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Exact duplicates share a fingerprint, which is searched only once. Duplicate rows are preserved. Rows
    with a null id are matched normally, but ``component_id`` is null only if the group has no other id.
    """
    fingerprints = checkpoint(fingerprint_texts(documents, simhash)).frame
    grouped = _with_group_representative(fingerprints, "doc_id", simhash)
    return grouped.selectExpr(
        "doc_id", "fingerprint", "coalesce(first, doc_id) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHashConfig = DEFAULT_SIMHASH
) -> DataFrame:
    """Deduplicate to one row per group from ``find_near_duplicate_groups``, keeping all columns.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by the smallest text hash.
    Among rows with identical id and text, an arbitrary one is kept.
    """
    keyed = documents.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "struct(*) AS row"
    )
    fingerprints = checkpoint(
        fingerprint_texts(keyed.selectExpr(*_ROW_KEY, "row.text"), simhash, _ROW_KEY)
    ).frame
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    duplicate_keys = checkpoint(
        _with_group_representative(fingerprints, sort_key, simhash)
        .filter("first IS NOT NULL")
        .groupBy(*_ROW_KEY)
        .agg(*named(stays=f"bool_or(first = {sort_key})", copies="count(*)"))
        .filter("NOT stays OR copies > 1"),
        repeated="count_if(stays)",
    )
    deduplicated = join_lookup(keyed, duplicate_keys, _ROW_KEY, "anti")
    if duplicate_keys.figures["repeated"]:
        retained_keys = MaterializedDataFrame(
            duplicate_keys.frame.filter("stays"), duplicate_keys.figures["repeated"]
        )
        deduplicated = deduplicated.union(
            join_lookup(keyed, retained_keys, _ROW_KEY, "semi").dropDuplicates(
                list(_ROW_KEY)
            )
        )
    return deduplicated.select("row.*")


def _with_group_representative(
    fingerprints: DataFrame, sort_key: str, simhash: SimHashConfig
) -> DataFrame:
    """Add ``first``: the minimum ``sort_key`` in the row's group, or null for a single-row group."""
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            *named(first=f"min({sort_key})", copies="count(*)")
        )
    ).frame
    labels = connected_components(
        checkpoint(
            find_spanning_edges(distinct, simhash.max_distance, simhash.subtrie_size)
        )
    )
    components = MaterializedDataFrame(
        labels.frame.toDF("fingerprint", "component"), labels.row_count
    )
    duplicates = join_lookup(
        distinct, components, ["fingerprint"], "left", may_be_hot=False
    ).filter("copies > 1 OR component IS NOT NULL")
    members = with_columns(
        duplicates, {"component": "coalesce(component, fingerprint)"}
    )
    representatives = checkpoint(
        members.groupBy("component").agg(*named(first="min(first)"))
    )
    groups = checkpoint(
        join_lookup(
            members.select("fingerprint", "component"), representatives, ["component"]
        )
    )
    return join_lookup(fingerprints, groups, ["fingerprint"], "left")


def _compute_fingerprints(simhash: SimHashConfig, texts: pa.Array) -> list:
    fingerprints = (
        _compute_fingerprint(text, simhash)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return [np.fromiter(fingerprints, np.int64, len(texts))]


def _compute_fingerprint(text: bytes, simhash: SimHashConfig) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(simhash.shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(simhash.seed),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
