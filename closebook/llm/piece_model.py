"""Parser for the vocabulary and settings in a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the published SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_SURFACE = 41, 42, 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by id, with whitespace markers replaced by spaces.

    `is_plain_bpe` is true if the model uses BPE with byte fallback, has no user-defined or unused
    pieces, and normalises text only by prepending a space.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    unknown_surface: bytes
    is_plain_bpe: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a model from the contents of a model file."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normaliser, denormaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        piece_types = [entry.get(_KIND, NORMAL) for entry in entries]
        plain_bpe_checks = (
            trainer.get(_ALGORITHM) == _BPE_MODEL_TYPE,
            trainer.get(_BYTE_FALLBACK),
            not trainer.get(_SPACE_AS_SUFFIX),
            not normaliser.get(_CHARACTER_MAP) and not denormaliser.get(_CHARACTER_MAP),
            normaliser.get(_DUMMY_PREFIX, True)
            and normaliser.get(_ESCAPE_SPACES, True),
            not normaliser.get(_SQUEEZE_SPACES, True),
            set(piece_types) <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        )
        return cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=piece_types,
            begin_id=trainer.get(_BEGIN_ID, 1),
            end_id=trainer.get(_END_ID, 2),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ),
            is_plain_bpe=all(plain_bpe_checks),
        )

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given type."""
        return {
            self.pieces[id_]: id_
            for id_, type_ in enumerate(self.kinds)
            if type_ == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, position = message[position], position + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, position
