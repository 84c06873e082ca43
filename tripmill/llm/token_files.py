"""A compressed, random-access file format for token ids.

Ids are split into fixed-size blocks. Each block is transposed into byte or bit planes, and each plane
is stored as a separate zstandard frame. The high-order planes have low entropy and compress best.

    planes of block 0 | planes of block 1 | ... | index | index size (8 bytes) | "TOKPLANE"

The index is compressed JSON containing the layout, the plane sizes of every block, and the id and
token count of every document. All numbers are little-endian.
"""

import dataclasses
import json
import struct
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import zstandard

from tripmill.errors import SettingsError, require_choice
from tripmill.llm.arrays import lengths_to_offsets

_MAGIC = b"TOKPLANE"
_TRAILER = struct.Struct("<Q8s")


@dataclasses.dataclass(frozen=True)
class TokenFileLayout:
    """File layout settings: ids per block, plane type (``byte`` or ``bit``) and compression level."""

    block_ids: int = 1 << 16
    planes: str = "byte"
    level: int = 1

    def __post_init__(self) -> None:
        require_choice("planes", self.planes, ("byte", "bit"))
        if self.block_ids < 1:
            raise SettingsError(f"block_ids must be at least 1, not {self.block_ids}")


class TokenFileWriter:
    """Writes documents to a stream, buffering less than one block between calls."""

    def __init__(self, stream: BinaryIO, id_type: np.dtype, layout: TokenFileLayout):
        self._stream = stream
        self._id_type = id_type
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
        self._held = np.empty(0, id_type)
        self._plane_sizes: list[list[int]] = []
        self.doc_ids: list[int | None] = []
        self.doc_tokens: list[int] = []

    def add(
        self, doc_ids: Sequence[int | None], lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids."""
        self.doc_ids.extend(doc_ids)
        self.doc_tokens.extend(lengths.tolist())
        self._held = np.concatenate(
            [self._held, token_ids.astype(self._id_type, copy=False)]
        )
        while len(self._held) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the final partial block and write the index. A file without an index cannot be opened."""
        if len(self._held):
            self._write_block()
        index = {
            "layout": dataclasses.asdict(self._layout),
            "id_type": self._id_type.str,
            "plane_sizes": self._plane_sizes,
            "doc_ids": self.doc_ids,
            "doc_tokens": self.doc_tokens,
        }
        compressed_index = self._compressor.compress(json.dumps(index).encode())
        self._stream.write(
            compressed_index + _TRAILER.pack(len(compressed_index), _MAGIC)
        )

    def _write_block(self) -> None:
        block, self._held = np.split(self._held, [self._layout.block_ids])
        planes = block.view(np.uint8).reshape(len(block), -1).T
        if self._layout.planes == "bit":
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        frames = [self._compressor.compress(plane.tobytes()) for plane in planes]
        self._plane_sizes.append([len(frame) for frame in frames])
        self._stream.write(b"".join(frames))


class TokenFileReader:
    """Reads any range of token ids from a file, decompressing only the blocks that overlap it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        index_end = stream.seek(0, 2) - _TRAILER.size
        index_size, magic = (
            _TRAILER.unpack(self._read(index_end, _TRAILER.size))
            if index_end > 0
            else (0, b"")
        )
        if magic != _MAGIC:
            raise ValueError(
                "this is no token file, or one that was not written to its end"
            )
        index = json.loads(
            self._decompressor.decompress(
                self._read(index_end - index_size, index_size)
            )
        )
        self._layout = TokenFileLayout(**index["layout"])
        self._id_type = np.dtype(index["id_type"])
        self._plane_sizes = index["plane_sizes"]
        self._block_starts = lengths_to_offsets(
            np.array([sum(sizes) for sizes in self._plane_sizes], np.int64)
        )
        self.doc_ids: list[int | None] = index["doc_ids"]
        self.doc_tokens = np.array(index["doc_tokens"], np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``, relative to the first token in the file."""
        first_block, offset = divmod(start, self._layout.block_ids)
        blocks = [
            self._block(block_index)
            for block_index in range(first_block, -(-stop // self._layout.block_ids))
        ]
        return np.concatenate([np.empty(0, self._id_type), *blocks])[
            offset : offset + stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        offsets = lengths_to_offsets(self._plane_sizes[block_index])
        data = self._read(self._block_starts[block_index], offsets[-1])
        frames = (
            self._decompressor.decompress(data[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        )
        planes = [np.frombuffer(frame, np.uint8) for frame in frames]
        if self._layout.planes == "bit":
            bits = np.unpackbits(planes, axis=1)[:, : self._layout.block_ids]
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).view(self._id_type).ravel()

    def _read(self, start: int, size: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(size)
