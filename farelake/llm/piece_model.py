"""Parse the vocabulary and settings from a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

SPACE_MARKER = "▁"
# Protobuf constants of the model file: piece types, model types and field numbers.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_KIND = 3
SPACE_AS_SUFFIX = 24
DUMMY_PREFIX = 3
UNKNOWN_SURFACE = " ⁇ ".encode()


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) >= 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model.

    ``ids`` and ``scores`` hold the pieces that can match text, which excludes control pieces such
    as ``</s>``. ``surfaces`` holds the bytes that each id decodes to.
    """

    serialized: bytes
    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool
    dummy_prefix: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a model file, rejecting word and character models and user-defined pieces."""
        fields = list(_iter_proto_fields(serialized))
        trainer = dict(_iter_proto_fields(dict(fields).get(TRAINER, b"")))
        normalizer = dict(_iter_proto_fields(dict(fields).get(NORMALIZER, b"")))
        if trainer.get(MODEL_KIND, UNIGRAM) not in (UNIGRAM, BPE) or trainer.get(
            SPACE_AS_SUFFIX
        ):
            raise ValueError(
                "only unigram and BPE models with leading spaces are supported"
            )

        ids = {}
        scores = {}
        surfaces = []
        byte_ids = {}
        unknown_id = 0
        entries = (
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        )
        for piece_id, entry in enumerate(entries):
            text = entry[PIECE_TEXT].decode()
            kind = entry.get(PIECE_KIND, NORMAL)
            if kind == NORMAL:
                ids[text] = piece_id
                scores[text] = struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
                surfaces.append(text.replace(SPACE_MARKER, " ").encode())
            elif kind == BYTE:
                surfaces.append(bytes.fromhex(text[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif kind == UNKNOWN:
                surfaces.append(UNKNOWN_SURFACE)
                unknown_id = piece_id
            elif kind == CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(
                    f"user-defined and unused pieces are not supported: {text!r}"
                )
        is_bpe = trainer.get(MODEL_KIND) == BPE
        dummy_prefix = bool(normalizer.get(DUMMY_PREFIX, 1))
        return cls(
            serialized,
            ids,
            scores,
            surfaces,
            byte_ids,
            unknown_id,
            is_bpe,
            dummy_prefix,
        )

    def ids_of(self, piece: str) -> list[int]:
        """Return a piece's id, falling back to byte ids or the unknown id if out of vocabulary."""
        if piece in self.ids:
            return [self.ids[piece]]
        if self.byte_ids:
            return [self.byte_ids[byte] for byte in piece.encode()]
        return [self.unknown_id]
