"""Pack documents into full training sequences with balanced compute cost.

With per-document attention masking, a sequence of one long document costs more than one of many
short documents, and a training step waits for its slowest sequence. Pieces are therefore assigned
longest first, each to the lowest-cost sequence with enough remaining capacity.
"""

import functools
import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.errors import SettingsError
from tripmill.functions.expressions import named
from tripmill.llm.arrays import to_binary_array, ranges, get_bytes_and_offsets
from tripmill.llm.encoding import Encoder
from tripmill.llm.tasks import select_id_and_text, map_batches
from tripmill.session import get_shuffle_partitions

_ID_TYPE = np.dtype("<u4")
_SEQUENCE_BITS = 32
_POOLS_PER_TASK = 32
# A pool exceeds its target size by this factor only if a row is heavily duplicated. It is then packed in batches.
_OVERFLOW_FACTOR = 8
_PIECES_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"
_PLACEMENTS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,"
    " cost double, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequences hold at most ``capacity`` tokens; n tokens cost ``linear_cost * n + quadratic_cost * n * n``.

    For a transformer with hidden size d, the cost ratio is 1 to 1 / (6 d). A piece that fits no sequence is split
    to fill the largest gap, if both parts get at least ``min_cut`` tokens. Documents are hash-partitioned into pools
    of about ``pool_bytes`` of text, so all pools have the same length distribution. Each pool is packed independently.
    """

    capacity: int = 4096
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (6 * 2048)
    min_cut: int = 16
    pool_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.min_cut, self.pool_bytes) < 1
            or min(self.linear_cost, self.quadratic_cost) < 0
        ):
            raise SettingsError(
                f"sizes must be positive and costs must not be negative: {self}"
            )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the compute cost of a piece of ``length`` tokens."""
        return self.linear_cost * length + self.quadratic_cost * length * length


DEFAULT_PACKING = PackingConfig()


class Placement(NamedTuple):
    """Assignment of ``length`` tokens of piece ``piece_no``, from index ``skipped``, to ``offset`` in a sequence."""

    piece_no: int
    skipped: int
    length: int
    sequence_no: int
    offset: int


def pack_documents(
    documents: DataFrame, encoder: Encoder, config: PackingConfig = DEFAULT_PACKING
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece; every token belongs to exactly one piece.

    A piece spans ``length`` tokens from ``start`` in document ``doc_id``, which has ``doc_tokens`` in total. It is
    placed at ``offset`` in ``sequence_id``, with its ``cost`` and its token ``ids`` as little-endian 32-bit integers.
    Sequence IDs are not contiguous. The result does not depend on how the input is partitioned or ordered.

    A null or empty text encodes to just the end token. Duplicate rows are each packed, and a null ID is passed
    through. Pieces of equal length are ordered by ``doc_id`` and ``start``.
    """
    texts_df = select_id_and_text(documents)
    (total_bytes,) = documents.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 1), 1)"
    ).first()
    pieces_df = map_batches(
        texts_df,
        functools.partial(_split_to_capacity, encoder, config.capacity),
        _PIECES_SCHEMA,
    )
    num_pools = math.ceil(total_bytes / config.pool_bytes)
    id_type = encoder.id_type
    num_partitions = min(
        num_pools,
        max(
            get_shuffle_partitions(documents.sparkSession), num_pools // _POOLS_PER_TASK
        ),
    )

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for batch in _coalesce_batches(batches, _OVERFLOW_FACTOR * config.pool_bytes):
            placements, num_sequences = _pack_pool(
                batch, id_type, config, num_sequences
            )
            yield placements

    return (
        pieces_df.selectExpr(
            "*", f"int(pmod(xxhash64(doc_id, start, ids), {num_pools})) AS pool"
        )
        .repartitionById(num_partitions, "pool")
        .sortWithinPartitions("pool", *pieces_df.columns)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENTS_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = DEFAULT_PACKING
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to capacity, piece ``lengths`` and total ``cost``."""
    pad_literal = f"X'{np.array(pad_id, _ID_TYPE).tobytes().hex()}'"
    concat_ids_expr = "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            *named(
                pieces="array_sort(collect_list(struct(offset, length, ids)))",
                cost="sum(cost)",
            )
        )
        .selectExpr(
            "sequence_id",
            f"rpad({concat_ids_expr}, {config.capacity * _ID_TYPE.itemsize}, {pad_literal}) AS ids",
            "pieces.length AS lengths",
            "cost",
        )
    )


def balance_pieces(
    lengths: Sequence[int], config: PackingConfig
) -> Iterator[Placement]:
    """Assign pieces no longer than the capacity to sequences, starting with the minimum sequence count.

    Sequences that can fit the current piece are kept in a min-heap by cost, and the rest in a min-heap by
    tokens used. Piece lengths never increase, so the least full of those is the first to become available again.
    """
    pending_pieces = sorted(
        (-length, piece_no, 0) for piece_no, length in enumerate(lengths)
    )
    num_sequences = math.ceil(sum(lengths) / config.capacity)
    available_heap = [(0.0, sequence_no, 0) for sequence_no in range(num_sequences)]
    unavailable_heap = []
    while pending_pieces:
        neg_length, piece_no, piece_offset = heapq.heappop(pending_pieces)
        length = -neg_length
        while unavailable_heap and unavailable_heap[0][0] + length <= config.capacity:
            used_tokens, sequence_no, cost = heapq.heappop(unavailable_heap)
            heapq.heappush(available_heap, (cost, sequence_no, used_tokens))
        if available_heap:
            cost, sequence_no, used_tokens = heapq.heappop(available_heap)
        elif (
            head_length := min(
                config.capacity - unavailable_heap[0][0], length - config.min_cut
            )
        ) >= config.min_cut:
            used_tokens, sequence_no, cost = heapq.heappop(unavailable_heap)
            heapq.heappush(
                pending_pieces,
                (head_length - length, piece_no, piece_offset + head_length),
            )
            length = head_length
        else:
            cost, sequence_no, used_tokens, num_sequences = (
                0.0,
                num_sequences,
                0,
                num_sequences + 1,
            )
        yield Placement(piece_no, piece_offset, length, sequence_no, used_tokens)
        heapq.heappush(
            unavailable_heap,
            (used_tokens + length, sequence_no, cost + config.cost(length)),
        )


def _split_to_capacity(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for encoded in encoder.encode(batches):
        piece_counts = -(-encoded.lengths // capacity)
        row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        starts = ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        doc_tokens = encoded.lengths[row_indices]
        lengths = np.minimum(doc_tokens - starts, capacity)
        yield [
            encoded.doc_ids.take(row_indices),
            starts,
            doc_tokens,
            to_binary_array(encoded.ids, lengths),
        ]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_pool(
    pieces: pa.RecordBatch,
    id_type: np.dtype,
    config: PackingConfig,
    first_sequence_no: int,
) -> tuple[pa.RecordBatch, int]:
    """Pack pieces from one pool into new sequences; return the placements and the next unused sequence number."""
    data, byte_offsets = get_bytes_and_offsets(pieces["ids"])
    token_ids = data.view(id_type)
    token_offsets = byte_offsets // id_type.itemsize
    piece_nos, piece_offsets, lengths, sequence_nos, offsets = np.array(
        list(balance_pieces(np.diff(token_offsets).tolist(), config))
    ).T
    placements = {
        "doc_id": pieces["doc_id"].take(piece_nos),
        "start": pieces["start"].to_numpy()[piece_nos] + piece_offsets,
        "length": lengths,
        "doc_tokens": pieces["doc_tokens"].take(piece_nos),
        "sequence_id": pieces["pool"][0].as_py() << _SEQUENCE_BITS
        | (first_sequence_no + sequence_nos),
        "offset": offsets,
        "cost": config.cost(lengths.astype(float)),
        "ids": to_binary_array(
            token_ids[ranges(token_offsets[piece_nos] + piece_offsets, lengths)].astype(
                _ID_TYPE
            ),
            lengths,
        ),
    }
    return pa.record_batch(placements), first_sequence_no + int(sequence_nos.max()) + 1
