"""Token shard file format: blocks of token ids, split into separately compressed byte planes.

    planes       for each block, four zstandard frames: byte 0 of every id, then bytes 1, 2 and 3
    documents    one zstandard frame of (doc_id, has_id, n_tokens) records, in file order
    chunk index  the file offset of every plane and of the documents, 8 bytes each
    trailer      the offset of the chunk index, the number of ids per block, and the magic bytes

All integers are little-endian. Every block except a shard's last has the same number of ids, so the
index maps any token position directly to its planes. With a small vocabulary, the high-order planes
are all zeros and compress to a few bytes.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

DOCUMENT_RECORD = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_MAGIC = b"TOKPLN01"
_TRAILER = struct.Struct("<QQ8s")
_N_PLANES = 4


class ShardWriter:
    """Appends documents to an open file, buffering less than one block of token ids."""

    def __init__(self, file: BinaryIO, block_ids: int, compression_level: int = 3):
        self._file, self._block_ids = file, block_ids
        self._compressor = zstandard.ZstdCompressor(
            compression_level, write_checksum=True
        )
        self._offsets, self._records = [0], bytearray()
        self._waiting = np.empty(0, "<u4")
        self.n_documents = self.n_tokens = 0

    def append(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append document records and their concatenated token ids."""
        self._records += documents.tobytes()
        self.n_documents += len(documents)
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids.astype("<u4")])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        for plane in block.view(np.uint8).reshape(-1, _N_PLANES).T:
            bytes_written = self._file.write(self._compressor.compress(plane.tobytes()))
            self._offsets.append(self._offsets[-1] + bytes_written)

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        bytes_written = self._file.write(self._compressor.compress(self._records))
        self._file.write(np.array(self._offsets, "<u8").tobytes())
        self._file.write(
            _TRAILER.pack(self._offsets[-1] + bytes_written, self._block_ids, _MAGIC)
        )


class ShardReader:
    """Random-access reader for an open shard. A training data loader can use it without Spark."""

    def __init__(self, file: BinaryIO):
        self._file = file
        trailer_offset = max(file.seek(0, 2) - _TRAILER.size, 0)
        trailer = self._bytes(trailer_offset, trailer_offset + _TRAILER.size)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        index_offset, self._block_ids, _ = _TRAILER.unpack(trailer)
        self._offsets = np.frombuffer(
            self._bytes(index_offset, trailer_offset), "<u8"
        ).tolist()
        records = zstandard.decompress(self._bytes(self._offsets[-1], index_offset))
        self.documents = np.frombuffer(records, DOCUMENT_RECORD)

    def _bytes(self, start: int, end: int) -> bytes:
        self._file.seek(start)
        return self._file.read(end - start)

    def _block(self, block_index: int) -> np.ndarray:
        offsets = self._offsets[
            _N_PLANES * block_index : _N_PLANES * (block_index + 1) + 1
        ]
        compressed = np.frombuffer(self._bytes(offsets[0], offsets[-1]), np.uint8)
        frames = np.split(compressed, [offset - offsets[0] for offset in offsets[1:-1]])
        planes = [
            np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
        ]
        return np.column_stack(planes).view("<u4").ravel()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at shard positions [start, end), reading only the blocks needed."""
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-end // self._block_ids)))
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            offset : offset + end - start
        ]
