"""Parse a SentencePiece model file and rebuild it with ``tokenizers`` library components."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from factorloom.errors import InvalidSetting

MARKER = "▁"

# Field numbers from the SentencePiece protobuf schema, grouped by message.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
# Protobuf wire types.
_VARINT = 0
_FIXED64 = 1
_DELIMITED = 2
_FIXED32 = 5


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in ``pieces``, ``scores`` and ``kinds``."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    trim_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        pieces = []
        specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
        try:
            for field_number, value in _fields(serialized):
                if field_number == _PIECES:
                    pieces.append(dict(_fields(value)))
                elif field_number in specs:
                    specs[field_number].update(_fields(value))
        except (IndexError, KeyError, TypeError) as error:
            raise InvalidSetting("this is not a SentencePiece model") from error
        trainer, normalizer = specs.values()
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        has_prefix_marker = normalizer.get(_ESCAPE_SPACES, 1) and not trainer.get(
            _MARKER_AS_SUFFIX
        )
        if not (pieces and model_type in (_UNIGRAM, _BPE) and has_prefix_marker):
            raise InvalidSetting(
                "only unigram and BPE models that mark word starts are supported"
            )
        return cls(
            pieces=[piece[_PIECE_TEXT].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ],
            kinds=[piece.get(_PIECE_KIND, PieceType.NORMAL.value) for piece in pieces],
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            trim_spaces=bool(normalizer.get(_TRIM_SPACES, 1)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """True if no piece spans a word and the whitespace that follows it."""
        return not any(MARKER in piece.lstrip(MARKER) for piece in self.pieces)

    def normalizer(self) -> normalizers.Normalizer | None:
        """Return a normaliser for character mapping and space trimming, or None if neither applies."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trim_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(r"\A | \z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def segmenter(self) -> Tokenizer:
        """Build a tokeniser that encodes normalised text as ids, replacing spaces with ``MARKER``."""
        tokenizer = self._unigram() if self.is_unigram else self._bpe()
        tokenizer.normalizer = normalizers.Replace(" ", MARKER)
        user_defined = [
            p
            for p, kind in zip(self.pieces, self.kinds)
            if kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(piece, normalized=True) for piece in user_defined]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == PieceType.BYTE:
                return bytes.fromhex(piece[3:5])
            special_surfaces = {
                PieceType.CONTROL: b"",
                PieceType.UNKNOWN: self.unknown_surface,
            }
            return special_surfaces.get(kind, piece.replace(MARKER, " ").encode())

        return list(map(decode_piece, self.pieces, self.kinds))

    def _unigram(self) -> Tokenizer:
        """Build a unigram tokeniser that treats a literal "<s>" or "<0x41>" as ordinary text.

        Special pieces are prefixed with a space, which never occurs after marker replacement. Byte
        pieces must keep their names, so the pre-tokeniser splits any text that matches one.
        """
        special_kinds = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        names = [
            f" {p}" if kind in special_kinds else p
            for p, kind in zip(self.pieces, self.kinds)
        ]
        vocabulary = list(zip(names, self.scores))
        unk_id = self.kinds.index(PieceType.UNKNOWN)
        tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id, self.byte_fallback))
        if self.byte_fallback:
            byte_pattern = Regex("<(?=0x[0-9A-F]{2}>)")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                byte_pattern, "merged_with_previous"
            )
        return tokenizer

    def _bpe(self) -> Tokenizer:
        """Build a BPE tokeniser, deriving the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by descending score. Ties,
        such as runs of spaces, must merge leftmost first. Ranking the longer left part first
        achieves this, because the leftmost piece then keeps growing.
        """
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        ranked_merges = sorted(
            (-score, -split, piece[:split], piece[split:])
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == PieceType.NORMAL
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        )
        model = models.BPE(
            piece_ids,
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=self.pieces[self.kinds.index(PieceType.UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
        return Tokenizer(model)


def without_normalizer(serialized: bytes) -> bytes:
    """Return the model with normalisation disabled, for text that is already normalised.

    Appending the overrides is enough, because later protobuf fields replace earlier ones.
    """
    overrides = [
        _CHARACTER_MAP << 3 | _DELIMITED,
        0,
        _DUMMY_PREFIX << 3,
        0,
        _TRIM_SPACES << 3,
        0,
    ]
    return serialized + bytes(
        [_NORMALIZER_SPEC << 3 | _DELIMITED, len(overrides), *overrides]
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
            yield field_number, value
            continue
        if wire_type == _DELIMITED:
            length, position = _read_varint(message, position)
        else:
            length = {_FIXED64: 8, _FIXED32: 4}[wire_type]
        position += length
        if position > len(message):
            raise IndexError("the message is cut short")
        yield field_number, message[position - length : position]


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
