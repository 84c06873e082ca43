"""Multi-pattern byte string search (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).

A cursor reads one block of bytes, and a shift table gives the distance it can advance before any pattern
could end. On a zero shift, the patterns with the same suffix hash are compared with the text. For NumPy
vectorization, the text is split into lanes whose cursors advance in lockstep.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tripmill.llm.arrays import ranges, get_bytes_and_offsets, slice_by_weight

_WORD_BYTES = 8
_LANE_BYTES = 256
_COMPARISON_BATCH_SIZE = 1 << 20
# Minimum pattern length of each class. Each class gets its own table, as the shortest pattern limits every shift.
_LENGTH_CLASSES = (1, 8, 16, 32)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Wu-Manber matcher for a set of distinct, non-empty patterns."""

    def __init__(self, patterns: pa.Array):
        data, offsets = get_bytes_and_offsets(patterns)
        self._bytes = _pad_bytes(data)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        length_classes = np.digitize(self._lengths, _LENGTH_CLASSES)
        self._tables = [
            _ShiftTable(
                self._bytes, offsets, np.flatnonzero(length_classes == length_class)
            )
            for length_class in np.unique(length_classes)
        ]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        padded = _pad_bytes(text)
        matches = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            for ends, pattern_indices in table.candidates(padded, len(text)):
                starts = ends - self._lengths[pattern_indices]
                matches.extend(
                    self._confirmed(
                        padded, starts[starts >= 0], pattern_indices[starts >= 0]
                    )
                )
        starts, pattern_indices = np.hstack(matches)
        return starts, pattern_indices

    def _confirmed(
        self, text: np.ndarray, starts: np.ndarray, pattern_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidates eight bytes at a time, prefix first, dropping each at its first mismatch."""
        offset = 0
        while len(starts):
            remaining = self._lengths[pattern_indices] - offset
            differences = _words(text, starts + offset) ^ _words(
                self._bytes, self._starts[pattern_indices] + offset
            )
            is_equal = (
                _keep_first_bytes(differences, np.minimum(remaining, _WORD_BYTES)) == 0
            )
            full_match = is_equal & (remaining <= _WORD_BYTES)
            partial_match = is_equal & (remaining > _WORD_BYTES)
            yield np.stack([starts[full_match], pattern_indices[full_match]])
            starts = starts[partial_match]
            pattern_indices = pattern_indices[partial_match]
            offset = offset + _WORD_BYTES


class _ShiftTable:
    """Shift table and suffix hash buckets for the patterns in one length class."""

    def __init__(
        self, patterns: np.ndarray, offsets: np.ndarray, pattern_indices: np.ndarray
    ):
        ends = offsets[pattern_indices + 1]
        min_length = int((ends - offsets[pattern_indices]).min())
        self._block_bytes = min(_WORD_BYTES, min_length // 2 + 1)
        max_shift = min(min_length - self._block_bytes + 1, np.iinfo(np.uint8).max)
        self._bits = int(np.clip(np.log2(len(ends) * max_shift) + 4, 12, 27))
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._hash_before(patterns, ends - shift)] = shift
        suffix_hashes = self._hash_before(patterns, ends)
        sort_order = np.argsort(suffix_hashes)
        self._suffixes = suffix_hashes[sort_order]
        self._bucketed = pattern_indices[sort_order]

    def candidates(
        self, text: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and pattern indices of candidate matches in bounded batches."""
        ends = self._stops(text, length)
        suffix_hashes = self._hash_before(text, ends)
        bucket_starts = np.searchsorted(self._suffixes, suffix_hashes)
        bucket_sizes = (
            np.searchsorted(self._suffixes, suffix_hashes, "right") - bucket_starts
        )
        for batch in slice_by_weight(bucket_sizes, _COMPARISON_BATCH_SIZE):
            yield np.repeat(ends[batch], bucket_sizes[batch]), self._bucketed[
                ranges(bucket_starts[batch], bucket_sizes[batch])
            ]

    def _stops(self, text: np.ndarray, length: int) -> np.ndarray:
        """Scan the text and return the visited offsets that have a zero shift."""
        cursors = np.arange(self._block_bytes, length + 1, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, length + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash_before(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidate_ends)

    def _hash_before(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block = _words(data, ends - self._block_bytes) & np.uint64(
            256**self._block_bytes - 1
        )
        return (block * _GOLDEN_RATIO >> np.uint64(64 - self._bits)).astype(np.int64)


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])


def _words(padded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each start offset."""
    return np.ndarray(len(padded) - _WORD_BYTES + 1, "<u8", padded, strides=(1,))[
        starts
    ]


def _keep_first_bytes(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shift all but the first ``counts`` bytes out of each word."""
    return words << (8 * (_WORD_BYTES - counts)).astype(np.uint64)
