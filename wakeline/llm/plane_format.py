"""A compressed file format for token ids that supports random access.

    chunks    Each is a block of ids, transposed into four byte planes, least significant first.
              Each plane is one zstandard frame with a checksum. Only the last block may be partial.
    index     The file offset of every plane, and of the index itself, as 64-bit integers.
    trailer   The number of ids and the ids per block as 64-bit integers, then the magic bytes.

All integers are little-endian and unsigned. With a small vocabulary, the high planes are all zero
and compress to almost nothing. Each remaining plane is entropy-coded separately.
"""

import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

from wakeline.llm.word_cache import TOKEN_ID_DTYPE

_MAGIC = b"PLANES01"
_TRAILER = struct.Struct("<QQ8s")
_OFFSET_DTYPE = np.dtype("<u8")
_NUM_PLANES = TOKEN_ID_DTYPE.itemsize


class PlaneWriter:
    """Streams packed ids to a file, buffering less than one block between writes."""

    def __init__(self, sink: pa.NativeFile, block_ids: int) -> None:
        self.n_ids = 0
        self._sink, self._block_ids = sink, block_ids
        self._pending, self._offsets = bytearray(), [0]
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def write(self, packed_ids: bytes) -> None:
        self.n_ids += len(packed_ids) // _NUM_PLANES
        self._pending += packed_ids
        while len(self._pending) >= self._block_ids * _NUM_PLANES:
            self._write_chunk()

    def finish(self) -> None:
        if self._pending:
            self._write_chunk()
        self._sink.write(np.array(self._offsets, _OFFSET_DTYPE).tobytes())
        self._sink.write(_TRAILER.pack(self.n_ids, self._block_ids, _MAGIC))

    def _write_chunk(self) -> None:
        block = self._pending[: self._block_ids * _NUM_PLANES]
        del self._pending[: len(block)]
        for plane in np.frombuffer(block, np.uint8).reshape(-1, _NUM_PLANES).T:
            bytes_written = self._sink.write(self._compressor.compress(plane.tobytes()))
            self._offsets.append(self._offsets[-1] + bytes_written)


class PlaneReader:
    """Reads ranges of ids, fetching and decompressing only the chunks that contain them."""

    def __init__(self, source: pa.NativeFile) -> None:
        trailer_offset = source.size() - _TRAILER.size
        trailer = (
            source.read_at(_TRAILER.size, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.n_ids, self._block_ids, _ = _TRAILER.unpack(trailer)
        index_size = (
            -(-self.n_ids // self._block_ids) * _NUM_PLANES + 1
        ) * _OFFSET_DTYPE.itemsize
        index = source.read_at(index_size, trailer_offset - index_size)
        self._offsets = np.frombuffer(index, _OFFSET_DTYPE)
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._block = lru_cache(maxsize=1)(self._read_block)

    def read(self, start: int, count: int) -> bytes:
        """Return ``count`` packed ids, beginning at token position ``start``."""
        if not 0 <= start <= start + count <= self.n_ids:
            raise IndexError(f"the file has {self.n_ids} ids")
        parts = []
        while count:
            chunk_idx, offset = divmod(start, self._block_ids)
            ids = self._block(chunk_idx)[offset : offset + count]
            parts.append(ids.tobytes())
            start, count = start + len(ids), count - len(ids)
        return b"".join(parts)

    def _read_block(self, chunk_idx: int) -> np.ndarray:
        offsets = self._offsets[
            chunk_idx * _NUM_PLANES : (chunk_idx + 1) * _NUM_PLANES + 1
        ].tolist()
        frames = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            self._decompressor.decompress(
                frames[start - offsets[0] : stop - offsets[0]]
            )
            for start, stop in zip(offsets, offsets[1:])
        ]
        return np.stack([np.frombuffer(plane, np.uint8) for plane in planes], axis=1)
