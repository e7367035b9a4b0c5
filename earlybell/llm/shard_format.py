"""Read and write a single shard of token ids in the Zstandard seekable format.

    frame ... frame     one independent frame per document: its ids, little-endian, 2 or 4 bytes each
    document index      a skippable frame: the id width, a checksum, and each frame's doc_id
    seek table          a skippable frame: each frame's compressed size, raw size and checksum, then the frame count

Any Zstandard tool can decompress the file to the raw id stream. For random access, a reader uses the seek table
at the end of the file to locate a document's frame, then decompresses and verifies only that frame.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from earlybell.llm.batches import lengths_to_offsets

# Magic numbers and layouts of the seekable format. The document index uses its own skippable-frame magic number.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

_INDEX_HEADER = struct.Struct("<BI")
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptShardError(ValueError):
    """Raised when a shard file is truncated or corrupt."""


def _checksum(data: bytes, seed: int = 0) -> int:
    return xxh64_intdigest(data, seed) & 0xFFFFFFFF


def _skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


class ShardWriter:
    """Appends documents to a stream; ``finish`` adds the index and the seek table."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = self.n_bytes = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        uncompressed = ids.astype(f"<u{self._id_bytes}").tobytes()
        frame = self._compressor.compress(uncompressed)
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))
        self.doc_ids.append(doc_id)
        self.n_tokens += len(ids)
        self.n_bytes += len(frame)

    def finish(self) -> None:
        """Write the document index, seek table and footer."""
        entries = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _INDEX_ENTRY
        ).tobytes()
        header = _INDEX_HEADER.pack(
            self._id_bytes, _checksum(entries, seed=self._id_bytes)
        )
        index = _skippable_frame(_INDEX_MAGIC, header + entries)
        seek_table = np.array(
            [*self._frames, (len(index), 0, _checksum(b""))], _SEEK_ENTRY
        )
        footer = _FOOTER.pack(len(seek_table), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            index + _skippable_frame(_SEEK_TABLE_MAGIC, seek_table.tobytes() + footer)
        )


class ShardReader:
    """Provides random access to the documents in a seekable stream, by their index in ``doc_ids``.

    ``token_offsets`` holds each document's starting token offset in this file, followed by the total token count.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_start, _FOOTER.size))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not n_frames:
            raise CorruptShardError("the file does not end with a seek table")
        table_start = footer_start - n_frames * _SEEK_ENTRY.itemsize
        self._table = np.frombuffer(
            self._read(table_start, footer_start - table_start), _SEEK_ENTRY
        )
        self._starts = lengths_to_offsets(self._table["stored"])
        if self._starts[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptShardError(
                "the seek table does not add up to the size of the file"
            )

        index = self._frame(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        id_bytes, checksum = _INDEX_HEADER.unpack_from(index)
        if _checksum(index[_INDEX_HEADER.size :], seed=id_bytes) != checksum:
            raise CorruptShardError("the document index fails its checksum")
        entries = np.frombuffer(index, _INDEX_ENTRY, offset=_INDEX_HEADER.size)
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.doc_ids = pa.array(
            entries["doc_id"].copy(), mask=entries["is_null"].copy()
        )
        self.token_offsets = lengths_to_offsets(self._table["plain"][:-1] // id_bytes)

    def ids(self, frame_index: int) -> np.ndarray:
        """Decompress, verify and return one document's token ids."""
        _, size, checksum = self._table[frame_index].item()
        try:
            uncompressed = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (len(uncompressed), _checksum(uncompressed)) != (size, checksum):
            raise CorruptShardError(f"frame {frame_index} fails its checksum")
        return np.frombuffer(uncompressed, self._id_type)

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._starts[frame_index]), int(self._table["stored"][frame_index])
        )

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptShardError("the file is too short for its seek table")
        self._stream.seek(start)
        return self._stream.read(size)
