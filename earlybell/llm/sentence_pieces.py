"""Encode documents with a SentencePiece model and decode ids back to text. Neither requires a shuffle."""

from __future__ import annotations

import codecs
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earlybell.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
    valid_text,
)
from earlybell.llm.columns import with_struct_fields
from earlybell.llm.piece_model import WORD_BOUNDARY_MARKER, SentencePieceModel
from earlybell.llm.viterbi import Segmenter
from earlybell.llm.word_cache import ID_TYPE, WordCache

# A control id produces no text but ends a run of byte pieces. Its sentinel is a byte that never occurs in UTF-8.
_CONTROL_BYTE = b"\xff"

# SentencePiece decodes each invalid byte to its own U+FFFD, whereas Python may replace several with just one.
_DECODE_ERROR_HANDLER = "earlybell.stray_bytes"
codecs.register_error(
    _DECODE_ERROR_HANDLER,
    lambda error: (
        "" if error.object[error.start] in _CONTROL_BYTE else "\ufffd",
        error.start + 1,
    ),
)


def encode_pieces(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add ``ids`` (matching the ``sentencepiece`` library's output), ``n_pieces`` and ``round_trip`` to every row.

    ``round_trip`` is true if decoding the ids reproduces the text exactly. It is false when encoding is lossy,
    for example for a character the model normalises, or for U+2581, which decodes as a space.

    Null or empty text has no ids, and long text is not truncated. Ties between segmentations go to the longer
    last piece. The result depends only on the text, so duplicate rows get the same ids and other columns may be
    null. Existing columns with the output names are overwritten. Empty input produces empty output.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = _Encoder(model).encode(texts)
        fields = [
            ids,
            pc.list_value_length(ids).cast(pa.int64()),
            pc.equal(_Decoder(model).decode(ids), texts),
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "n_pieces", "round_trip"])

    encoded = map_slices(
        encode,
        valid_text(),
        "struct<ids: array<int>, n_pieces: long, round_trip: boolean>",
    )
    return with_struct_fields(documents, encoded)


def decode_pieces(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row's ``ids`` array into a ``text`` column.

    Null arrays, null ids and control ids produce no text. Out-of-range ids decode as the unknown
    piece, and invalid UTF-8 bytes as U+FFFD.
    """
    ids = col("ids").cast("array<long>")
    return encoded_df.withColumn(
        "text",
        map_slices(lambda id_lists: _Decoder(model).decode(id_lists), ids, "string"),
    )


@lru_cache(maxsize=1)
class _Encoder:
    """SentencePiece encoder, built once per Python worker so that its word cache is reused across tasks."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._library = processor = model.processor()
        all_ids = range(len(processor))
        byte_ids = sorted(filter(processor.is_byte, all_ids), key=processor.id_to_piece)
        special_ids = {
            processor.unk_id(),
            *byte_ids,
            *filter(processor.is_control, all_ids),
        }
        piece_to_id = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in all_ids
            if piece_id not in special_ids
        }
        scores = np.array([processor.get_score(piece_id) for piece_id in all_ids])
        segmenter = Segmenter(
            piece_to_id, scores, processor.unk_id(), np.array(byte_ids), model.is_bpe
        )

        # Split words at character boundaries where the adjacent byte pair does not occur in any piece.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, piece_to_id)), np.uint8
        )
        self._may_cut[piece_bytes[:-1], piece_bytes[1:]] = False
        self._cache = WordCache(self._word_starts, segmenter.encode_words)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        return self._may_cut.ravel()[np.roll(data, 1).astype(np.uint16) << 8 | data]

    def encode(self, texts: pa.Array) -> pa.Array:
        normalised = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = flatten_bytes(self._cache.encode(normalised))
        ids = data.view(np.int32)
        offsets = offsets // ID_TYPE.itemsize
        unk_indices = np.flatnonzero(ids == self._library.unk_id())
        # Collapse consecutive unknown characters within a text into a single piece.
        drop_indices = np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], offsets)
        return pa.ListArray.from_arrays(
            offsets - np.searchsorted(drop_indices, offsets),
            np.delete(ids, drop_indices),
        )


@lru_cache(maxsize=1)
class _Decoder:
    """Decodes ids with a vectorised byte lookup. A text's first piece uses a variant without the added prefix space."""

    def __init__(self, model: SentencePieceModel) -> None:
        processor = model.processor()
        self._size = len(processor)
        self._unknown_id = processor.unk_id()

        def piece_to_bytes(piece_id: int, is_first: bool) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_control(piece_id):
                return _CONTROL_BYTE
            if processor.is_byte(piece_id):
                return bytes([int(piece.strip("<>"), 16)]).replace(
                    _CONTROL_BYTE, "\ufffd".encode()
                )
            if is_first or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return piece.replace(WORD_BOUNDARY_MARKER, " ").encode()

        inner, leading = (
            [piece_to_bytes(i, is_first) for i in range(self._size)]
            for is_first in (False, True)
        )
        self._surfaces = pa.array(inner + leading, pa.large_binary())
        surface_forms = leading if model.trims_spaces else inner
        self._opens_text = np.array(
            [form not in (b"", _CONTROL_BYTE) for form in surface_forms]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        values = id_lists.flatten()
        offsets -= np.searchsorted(pc.indices_nonzero(values.is_null()), offsets)
        ids = values.drop_null().to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)

        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            positions, ends = positions[positions < ends], ends[positions < ends]
            before_text_start = ~self._opens_text[ids[positions]]
            ids[positions] += self._size
            positions = positions[before_text_start] + 1
            ends = ends[before_text_start]
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors=_DECODE_ERROR_HANDLER) for text in texts], pa.string()
        )
