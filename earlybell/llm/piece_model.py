"""Load a SentencePiece model file: its pieces, their scores and its whitespace settings."""

from __future__ import annotations

from dataclasses import dataclass, field
from pathlib import Path

from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_KIND = 3
_MODEL_KIND = 3
_MARK_AS_SUFFIX = 24
_TRIMS_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5


@dataclass(frozen=True)
class SentencePieceModel:
    """A unigram or BPE model that is serialised in task closures."""

    serialised: bytes = field(repr=False)
    is_bpe: bool
    trims_spaces: bool

    @classmethod
    def load(cls, path: str | Path) -> SentencePieceModel:
        """Load a ``.model`` file, rejecting models with user-defined or unused pieces, or suffix boundary markers."""
        serialised = Path(path).read_bytes()
        fields = _fields(serialised)
        trainer, normaliser = (
            dict(_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALISER)
        )
        piece_kinds = {
            dict(_fields(piece)).get(_PIECE_KIND)
            for number, piece in fields
            if number == _PIECES
        }
        kind = trainer.get(_MODEL_KIND, _UNIGRAM)
        if (
            kind not in (_UNIGRAM, _BPE)
            or trainer.get(_MARK_AS_SUFFIX)
            or piece_kinds & {_USER_DEFINED, _UNUSED}
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        return cls(serialised, kind == _BPE, bool(normaliser.get(_TRIMS_SPACES, True)))

    def processor(self) -> SentencePieceProcessor:
        """Create a ``SentencePieceProcessor`` for access to the model's pieces and character normalisation."""
        return SentencePieceProcessor(model_proto=self.serialised)


def _fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs, to read settings ``sentencepiece`` does not expose."""
    fields, offset = [], 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields.append((field_number, value))
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = start
    while message[end] & 0x80:
        end += 1
    return (
        sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start : end + 1])
        ),
        end + 1,
    )
