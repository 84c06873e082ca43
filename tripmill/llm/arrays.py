"""Whole-batch helpers for the Arrow and NumPy code that runs inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TextParts(NamedTuple):
    """The words or lines of a batch of texts, in order, and for each the number of its text."""

    values: pa.Array
    text_nos: np.ndarray


def flatten(lists: pa.ListArray) -> TextParts:
    """The strings in ``lists`` that are not empty."""
    values = lists.flatten()
    filled = pc.greater(pc.binary_length(values), 0)
    return TextParts(
        values.filter(filled), pc.list_parent_indices(lists).filter(filled).to_numpy()
    )


def split_words(texts: pa.Array) -> TextParts:
    """The runs of characters other than ASCII white space."""
    return flatten(pc.ascii_split_whitespace(texts))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts' starts and of the last one's end."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, except that a heavier item is a slice by itself."""
    before, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(before, before[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def group_by_text(
    text_nos: np.ndarray, values: pa.Array, text_count: int
) -> pa.ListArray:
    """One list for each text; ``values`` are in the order of their ``text_nos``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_nos, minlength=text_count)), values
    )


def to_binary_array(numbers: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``numbers``, each as the bytes in which it lies."""
    offsets = (lengths_to_offsets(lengths) * numbers.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(numbers)]
    )


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of 31-bit numbers, in order, and how often each occurs."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
