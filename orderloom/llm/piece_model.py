"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Enum values and field numbers from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARSMAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_VARINT = 0
_FIXED_64 = 1
_DELIMITED = 2
_FIXED_32 = 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings of a unigram or BPE model. A piece's index is its token id."""

    pieces: list[Piece]
    model_type: int
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a serialized model; raise ``ValueError`` if it is malformed or unsupported."""
        fields = list(_fields(proto))
        pieces = [
            _parse_piece(value)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value for field_number, value in fields if field_number == spec
                    )
                )
            )
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        model_type = trainer.get(_MODEL_TYPE, UNIGRAM)
        kinds = [piece.kind for piece in pieces]
        if kinds.count(UNKNOWN) != 1:
            raise ValueError(
                "A SentencePiece model has exactly one piece for unknown text"
            )
        if (
            model_type not in (UNIGRAM, BPE)
            or model_type == BPE
            and USER_DEFINED in kinds
        ):
            raise ValueError(
                "Supported are unigram models, and BPE without user-defined symbols"
            )
        if trainer.get(_WHITESPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_WHITESPACES, True
        ):
            raise ValueError("Only models that mark the start of a word are supported")
        return cls(
            pieces=pieces,
            model_type=model_type,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            charsmap=normalizer.get(_CHARSMAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer.get(_REMOVE_EXTRA_WHITESPACES, True)),
        )

    def encodes_words_apart(self) -> bool:
        """Return whether encoding word by word is guaranteed to match encoding the whole text."""
        spans_words = any(
            WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )
        may_add_spaces = bool(self.charsmap) and not self.squeezes_spaces
        return self.dummy_prefix and not spans_words and not may_add_spaces

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id, keeping word boundary markers."""
        special_surfaces = {CONTROL: "", UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, text).encode()
            )
            for text, _, kind in self.pieces
        ]

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer that treats control pieces in the input as plain text."""
        tokenizer = Tokenizer(
            self._bpe() if self.model_type == BPE else self._unigram()
        )
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|(?<= ) +|[ {WORD_BOUNDARY_MARKER}]+\z"), ""
                )
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(WORD_BOUNDARY_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", WORD_BOUNDARY_MARKER)]
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(WORD_BOUNDARY_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Strip(" ", int(self.dummy_prefix), 0),
            ]
        )
        return tokenizer

    def _unigram(self) -> models.Unigram:
        min_score = min(piece.score for piece in self.pieces)
        # The library can match any vocabulary entry, so prefix special pieces with a space (absent
        # from normalised text) and score byte pieces below their six characters encoded separately.
        special_kinds = (UNKNOWN, CONTROL, UNUSED)
        vocabulary = [
            (
                " " + text if kind in special_kinds else text,
                7 * min_score - 1 if kind == BYTE else score,
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocabulary, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        normal_scores = {
            text: score for text, score, kind in self.pieces if kind == NORMAL
        }
        # Rank merges by the score of the resulting piece. SentencePiece breaks ties by taking the
        # leftmost pair, which in a run of spaces is the one with the longest left part.
        merges = sorted(
            (-score, -split_index, text[:split_index], text[split_index:])
            for text, score in normal_scores.items()
            for split_index in range(1, len(text))
            if text[:split_index] in normal_scores
            and text[split_index:] in normal_scores
        )
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in merges],
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields.get(_TEXT, b"").decode(), score, fields.get(_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size = {_FIXED_32: 4, _FIXED_64: 8}.get(wire_type)
            if wire_type == _DELIMITED:
                size, offset = _read_varint(message, offset)
            if size is None or offset + size > len(message):
                raise ValueError("Not a SentencePiece model, or one that is cut off")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("Not a SentencePiece model, or one that is cut off")
