"""Detect benchmark contamination in documents by matching word n-grams.

Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Texts are normalized
to words separated by single spaces, and every n-gram of a benchmark item becomes a Wu-Manber pattern.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmill.functions.expressions import quoted, with_columns
from tripmill.llm.arrays import (
    count_pairs,
    group_by_text,
    lengths_to_offsets,
    ranges,
    get_bytes_and_offsets,
)
from tripmill.llm.tasks import (
    SANITIZED_TEXT,
    WRAPPED_COLUMNS,
    map_texts,
    unwrap_rows,
    wrap_rows,
)
from tripmill.llm.wu_manber import WuManber
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import with_exclusive_running_sum
from tripmill.storage.workspace import checkpoint

_SPACE = ord(" ")
_NORMALIZATION_TABLE = np.array(
    [
        code if code > 127 or chr(code).isalnum() else _SPACE
        for code in bytes(range(256)).lower()
    ],
    "u1",
)
_HITS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    keep_columns: Sequence[str] = ("doc_id",),
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``keep_columns``, ``n_words``, ``hit_words`` and ``item_ids`` for every document.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the
    whole item if it is shorter. ``hit_words`` holds the zero-based positions of the words covered by
    any matching window, and ``item_ids`` the ids of those windows' items, as sorted strings.

    Each broadcast search index covers at most ``shard_bytes`` of benchmark text plus one item, and no
    document text is shuffled. A larger benchmark requires one extra document scan per additional shard.

    Rows are evaluated independently, so null ids, duplicate ids and duplicate rows each get their own
    result. Null and empty texts have no words. Items that share an id count as one, and a null item id
    becomes ``''``. An empty benchmark matches nothing.
    """

    def search_shard(
        items: pa.Table, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        broadcast_index = df.sparkSession.sparkContext.broadcast(
            _WindowIndex(items, window_words)
        )
        return map_texts(
            df, lambda texts: broadcast_index.value.hits(texts), _HITS_SCHEMA, columns
        )

    shards = _collect_shards(benchmark_df, shard_bytes)
    first_shard = next(shards)
    hashed_df = with_columns(
        documents_df, {"_row_hash": "sha2(concat_ws(':', doc_id, '', text), 256)"}
    )
    extra_hit_dfs = [
        search_shard(items, hashed_df, ["_row_hash"]).filter(
            "array_size(hit_words) > 0"
        )
        for items in shards
    ]
    if not extra_hit_dfs:
        return search_shard(first_shard, documents_df, keep_columns)
    result_df = search_shard(first_shard, hashed_df, [*keep_columns, "_row_hash"])
    for hits_df in extra_hit_dfs:
        distinct_hits_df = hits_df.selectExpr(
            "_row_hash", "hit_words AS _hit_words", "item_ids AS _item_ids"
        ).distinct()
        merged_columns = {
            name: f"array_sort(array_union({name}, coalesce(_{name}, array())))"
            for name in ("hit_words", "item_ids")
        }
        joined_df = join_lookup(
            result_df,
            checkpoint(distinct_hits_df),
            ["_row_hash"],
            "left",
            may_be_hot=False,
        )
        result_df = with_columns(joined_df, merged_columns).drop(
            "_hit_words", "_item_ids"
        )
    return result_df.drop("_row_hash")


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds a match. All columns are kept, and null text stays null."""
    scanned_df = find_leaks(
        wrap_rows(documents_df, "doc_id"), benchmark_df, window_words, WRAPPED_COLUMNS
    )
    return unwrap_rows(
        scanned_df.filter("array_size(hit_words) = 0"), documents_df.columns
    )


def _collect_shards(benchmark_df: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Collect benchmark items to the driver one size-limited shard at a time. Yields at least one shard."""
    items_df = checkpoint(
        benchmark_df.selectExpr(
            "coalesce(string(item_id), '') AS item_id", f"{SANITIZED_TEXT} AS text"
        ),
        size="coalesce(sum(octet_length(text) + 1), 0)",
    )
    with_offsets_df = with_exclusive_running_sum(
        items_df, [], ["item_id", "text"], "octet_length(text) + 1", "bytes_before"
    )
    for shard_index in range(max(items_df.figures["size"] - 1, 0) // shard_bytes + 1):
        yield with_offsets_df.filter(
            f"bytes_before DIV {shard_bytes} = {shard_index}"
        ).toArrow()


class _NormalizedTexts(NamedTuple):
    """Concatenated texts, each as ``" word word "``. The double space between texts prevents matches across them."""

    data: np.ndarray
    spaces: np.ndarray
    first_spaces: np.ndarray
    word_counts: np.ndarray


def _normalize_texts(texts: pa.Array) -> _NormalizedTexts:
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    )
    data = _NORMALIZATION_TABLE[data]
    is_space = data == _SPACE
    keep_mask = ~(is_space & np.roll(is_space, 1))
    keep_mask[offsets[:-1]] = True
    first_spaces = np.searchsorted(np.flatnonzero(is_space & keep_mask), offsets)
    data = data[keep_mask]
    return _NormalizedTexts(
        data,
        np.flatnonzero(data == _SPACE),
        first_spaces[:-1],
        np.diff(first_spaces) - 1,
    )


class _WindowIndex:
    """A search index that maps each distinct word window to the benchmark items containing it."""

    def __init__(self, items: pa.Table, window_words: int):
        normalized = _normalize_texts(items["text"].combine_chunks())
        self._item_ids, item_indices = np.unique(
            items["item_id"].to_numpy(), return_inverse=True
        )
        widths = np.minimum(normalized.word_counts, window_words)
        window_counts = np.where(widths > 0, normalized.word_counts - widths + 1, 0)
        first_words = ranges(normalized.first_spaces, window_counts)
        widths = np.repeat(widths, window_counts)
        data = normalized.data.tobytes()
        starts = normalized.spaces[first_words]
        ends = normalized.spaces[first_words + widths] + 1
        windows = pa.array(
            (data[start:end] for start, end in zip(starts, ends)), pa.binary()
        ).dictionary_encode()
        self._search = WuManber(windows.dictionary)
        self._widths = np.zeros(len(windows.dictionary), np.int32)
        self._widths[windows.indices.to_numpy()] = widths
        window_indices, self._owners, _ = count_pairs(
            windows.indices.to_numpy(), np.repeat(item_indices, window_counts)
        )
        self._first_owners = lengths_to_offsets(np.bincount(window_indices))

    def hits(self, texts: pa.Array) -> list:
        normalized = _normalize_texts(texts)
        starts, window_indices = self._search.find(normalized.data)
        first_words = np.searchsorted(normalized.spaces, starts)
        text_indices = (
            np.searchsorted(normalized.first_spaces, first_words, "right") - 1
        )

        widths = self._widths[window_indices]
        word_positions = ranges(
            first_words - normalized.first_spaces[text_indices], widths
        )
        hit_text_indices, hit_words, _ = count_pairs(
            np.repeat(text_indices, widths), word_positions
        )

        text_indices, window_indices, _ = count_pairs(text_indices, window_indices)
        item_counts = (
            self._first_owners[window_indices + 1] - self._first_owners[window_indices]
        )
        matched_items = self._owners[
            ranges(self._first_owners[window_indices], item_counts)
        ]
        contaminated_text_indices, item_indices, _ = count_pairs(
            np.repeat(text_indices, item_counts), matched_items
        )
        return [
            normalized.word_counts,
            group_by_text(
                hit_text_indices, pa.array(hit_words, pa.int32()), len(texts)
            ),
            group_by_text(
                contaminated_text_indices,
                pa.array(self._item_ids[item_indices], pa.string()),
                len(texts),
            ),
        ]
