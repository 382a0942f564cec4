"""Loader for SentencePiece byte-pair encoding (BPE) model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# The symbol that represents a space inside a piece.
SPACE_MARK = "▁"

# Piece type enum values, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Protobuf field numbers for the model, piece, trainer and normaliser messages.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _START_ID, _END_ID, _UNKNOWN_SURFACE = (
    3,
    24,
    35,
    41,
    42,
    44,
)
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary indexed by token id. Merges that produce higher-scoring pieces are applied first."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    # Whether to prepend a space to every text, so that its first word is encoded like any other.
    dummy_prefix: bool = True
    start_id: int = 1
    end_id: int = 2
    unknown_surface: str = " ⁇ "


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no text normalisation. Raise ``ValueError`` for any other model."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    model = PieceModel(
        pieces=tuple(entry[_TEXT].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        kinds=tuple(entry.get(_KIND, NORMAL) for entry in entries),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        start_id=trainer.get(_START_ID, PieceModel.start_id),
        end_id=trainer.get(_END_ID, PieceModel.end_id),
        unknown_surface=trainer.get(
            _UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()
        ).decode(),
    )

    normal_pieces = {
        piece
        for piece, kind in zip(model.pieces, model.kinds, strict=True)
        if kind == NORMAL
    }
    unsupported = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "removes spaces": normalizer.get(_REMOVE_EXTRA_SPACES, True),
        "doesn't mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": not set(model.kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        "has characters only inside longer pieces": not set("".join(normal_pieces))
        <= normal_pieces,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"the model {path} is not supported: it {' and '.join(reasons)}"
        )
    return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message, with varints as integers and the rest as bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + length]
            position += length
