"""Parse the pieces, scores and normaliser settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers of the model file, grouped by message.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _MARK_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """The piece types that can be compiled into a transducer."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType

    @property
    def surface(self) -> bytes:
        """The bytes this piece decodes to."""
        match self.kind:
            case PieceType.NORMAL:
                return self.text.replace(WORD_BOUNDARY_MARKER, " ").encode()
            case PieceType.BYTE:
                return bytes([int(self.text.strip("<>"), 16)])
            case PieceType.UNKNOWN:
                return " \N{DOUBLE QUESTION MARK} ".encode()
        return b""


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary with byte fallback."""

    pieces: list[Piece]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Read a model file. One that could not be followed exactly is a `ValueError`: it lacks
        byte fallback, or has a character map, user-defined pieces or word marks at the end.
        """
        fields = list(_fields(content))
        trainer = dict(_fields(dict(fields).get(_TRAINER, b"")))
        normaliser = dict(_fields(dict(fields).get(_NORMALISER, b"")))
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        vocab = {piece.text for piece in pieces if piece.kind == PieceType.NORMAL}
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        requirements = {
            "a unigram or BPE vocabulary": model_type in (_UNIGRAM, _BPE),
            "byte fallback": sum(piece.kind == PieceType.BYTE for piece in pieces)
            == 256,
            "a piece for each character that it uses": vocab.issuperset("".join(vocab)),
            "no character map": not normaliser.get(_CHARACTER_MAP),
            "word marks for spaces": normaliser.get(_MARK_SPACES, 1),
            "word marks in front": not trainer.get(_MARK_AS_SUFFIX),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The SentencePiece model must have {', '.join(unmet)}.")
        flags = (
            bool(normaliser.get(flag, 1)) for flag in (_ADD_PREFIX, _SQUEEZE_SPACES)
        )
        return cls(pieces, model_type == _BPE, *flags)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    offset = 0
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
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
