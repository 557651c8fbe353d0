"""A file format that transposes token ids into byte or bit planes and compresses them.

The high bits of token ids are mostly zero, while the low bits are close to random. Storing each
plane separately lets zstandard model them independently. The file layout (little-endian) is:

- blocks: for each block of ids, one zstandard frame per plane, least significant plane first;
- block index: the 64-bit offset of every frame, followed by the end offset of the last frame;
- footer: the id count, ids per block, bits per plane and magic bytes.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from seriescast.llm.tokens import TOKEN_ID_DTYPE

_FOOTER_FORMAT = "<QII8s"
_MAGIC_BYTES = b"IDPLANE1"
_ID_BITS = 32


@dataclass(frozen=True)
class PlaneFormat:
    """Compression settings: ``block_ids`` ids per block, split into planes of ``plane_bits`` (1 or 8) bits."""

    block_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 1

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "A plane holds 1 or 8 bits of each id, and a block at least one id."
            )


class PlaneWriter:
    """Writes ids to ``stream``, buffering any partial block. Call ``finish`` to complete the file."""

    def __init__(self, stream: pa.NativeFile, plane_format: PlaneFormat):
        self.n_ids = 0
        self._stream, self._layout = stream, plane_format
        self._compressor = zstandard.ZstdCompressor(
            plane_format.level, write_checksum=True
        )
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._offsets = [0]

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids], dtype=TOKEN_ID_DTYPE)
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        footer_fields = (self.n_ids, self._layout.block_ids, self._layout.plane_bits)
        self._stream.write(struct.pack(_FOOTER_FORMAT, *footer_fields, _MAGIC_BYTES))

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        planes = block.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
        if self._layout.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        for plane in planes:
            frame = self._compressor.compress(np.ascontiguousarray(plane))
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads arbitrary ranges of ids from ``stream``, decompressing only the blocks that contain them."""

    def __init__(self, stream: pa.NativeFile):
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        index_end = max(stream.size() - footer_bytes, 0)
        footer = stream.read_at(footer_bytes, index_end)
        if len(footer) < footer_bytes or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("This is no complete file of token planes.")
        self.n_ids, self._block_ids, plane_bits, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._stream = stream
        self._n_planes = _ID_BITS // plane_bits
        index_bytes = 8 * (-(-self.n_ids // self._block_ids) * self._n_planes + 1)
        self._offsets = np.frombuffer(
            stream.read_at(index_bytes, index_end - index_bytes), "<u8"
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest: tuple[int, np.ndarray] | None = None

    def read(self, start: int, length: int) -> bytes:
        if not 0 <= start <= start + length <= self.n_ids:
            raise IndexError(
                f"The file has {self.n_ids} ids, not {length} from {start} on."
            )
        parts = []
        while length:
            block_index, offset = divmod(start, self._block_ids)
            if self._latest is None or self._latest[0] != block_index:
                self._latest = block_index, self._read_block(block_index)
            parts.append(self._latest[1][offset : offset + length])
            start = start + len(parts[-1])
            length = length - len(parts[-1])
        return b"".join(parts)

    def _read_block(self, block_index: int) -> np.ndarray:
        offsets = self._offsets[block_index * self._n_planes :][
            : self._n_planes + 1
        ].tolist()
        data = self._stream.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = [
            data[start - offsets[0] : end - offsets[0]]
            for start, end in zip(offsets, offsets[1:])
        ]
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        if self._n_planes == _ID_BITS:
            n_ids = min(self._block_ids, self.n_ids - block_index * self._block_ids)
            bits = np.unpackbits(np.stack(planes), axis=1, count=n_ids)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).ravel().view(TOKEN_ID_DTYPE)
