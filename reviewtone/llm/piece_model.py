"""Parser for SentencePiece model files."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, numbered as in the file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary with its normaliser settings."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse the contents of a ``.model`` file. Field numbers follow the public ``ModelProto`` schema."""
        model = _parse_fields(content)
        trainer, normaliser = (
            _parse_singular_fields(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        pieces = tuple(
            Piece(
                piece[1].decode(),
                struct.unpack("<f", piece.get(2, bytes(4)))[0],
                PieceType(piece.get(3, PieceType.NORMAL)),
            )
            for piece in map(_parse_singular_fields, model[1])
        )
        algorithm = trainer.get(3, _UNIGRAM)
        space_as_suffix = trainer.get(24)
        escapes_spaces = normaliser.get(5, True)
        if algorithm not in (_UNIGRAM, _BPE) or space_as_suffix or not escapes_spaces:
            raise ValueError(
                "Only unigram and BPE models that mark the space before a word are supported."
            )
        if algorithm == _BPE and any(
            piece.kind is PieceType.UNUSED for piece in pieces
        ):
            raise ValueError(
                "BPE models with a restricted vocabulary are not supported."
            )
        return cls(
            pieces,
            is_bpe=algorithm == _BPE,
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(2, b""),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_spaces=bool(normaliser.get(4, True)),
        )


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
