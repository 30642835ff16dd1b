"""Parsing of SentencePiece BPE model files into lookup arrays for encoding and decoding."""

import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from strongroom.llm.arrays import KeyIndex

SPACE_MARK = "▁"
CODE_POINT_BITS = 21

# Field numbers and enum values from the published SentencePiece protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_TEXT = 41, 42, 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of piece ids or code points into a single integer key."""
    return left.astype(np.int64) << CODE_POINT_BITS | right


class PieceModel:
    """A BPE model with byte fallback and no text normalisation, as used by language models.

    Other model types raise ``ValueError``, since their encoding wouldn't match ``sentencepiece``.
    """

    def __init__(self, serialised: bytes):
        fields = list(_fields(serialised))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normaliser, denormaliser = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        texts = [entry[_TEXT].decode() for entry in entries]
        kinds = np.array([entry.get(_KIND, _NORMAL) for entry in entries])
        scores = np.array(
            [struct.unpack("<f", e.get(_SCORE, bytes(4)))[0] for e in entries]
        )
        vocab = {texts[i]: i for i in np.flatnonzero(kinds == _NORMAL).tolist()}
        _validate_supported_model(trainer, normaliser, denormaliser, kinds, vocab)

        self.size = len(texts)
        self.begin_id = trainer.get(_BEGIN_ID, 1)
        self.end_id = trainer.get(_END_ID, 2)
        self.unknown_id = int(np.argmax(kinds == _UNKNOWN))
        self.dummy_prefix = bool(normaliser.get(_DUMMY_PREFIX, True))
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._index_characters(vocab)
        self._index_merges(vocab, scores)
        self._index_surfaces(texts, kinds, trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()))

    @staticmethod
    def read(path: str) -> "PieceModel":
        """Load a model file on the driver; executors receive the model in the task closure."""
        return PieceModel(Path(path).read_bytes())

    def _index_characters(self, vocab: dict[str, int]) -> None:
        """Index character ids by code point (ending in a -1 sentinel), and bigrams in pieces."""
        characters = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self.character_ids = np.full(max(characters) + 2, -1, np.int32)
        self.character_ids[list(characters)] = list(characters.values())
        self.character_ids[ord(" ")] = vocab[SPACE_MARK]
        pairs = {
            (vocab[a], vocab[b])
            for text in vocab
            for a, b in zip(text, text[1:], strict=False)
        }
        self.neighbours = KeyIndex(pair_keys(*np.array(sorted(pairs)).T))

    def _index_merges(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        """Index each pair of pieces that concatenates to another. Equal scores share a rank."""
        left, right, merged = np.array(
            [
                (vocab[text[:split]], vocab[text[split:]], piece_id)
                for text, piece_id in vocab.items()
                for split in range(1, len(text))
                if text[:split] in vocab and text[split:] in vocab
            ]
        ).T
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.merges = KeyIndex(pair_keys(left, right))
        self.no_merge = self.size
        self.merged_ids = np.append(merged, -1).astype(np.int32)
        self.merge_ranks = np.append(ranks[merged], self.no_merge)

    def _index_surfaces(
        self, texts: list[str], kinds: np.ndarray, unknown_surface: bytes
    ) -> None:
        def decode_piece(text: str, kind: int) -> bytes:
            if kind == _BYTE:
                return bytes([int(text[1:-1], 16)])
            unescaped = text.replace(SPACE_MARK, " ").encode()
            return {_UNKNOWN: unknown_surface, _CONTROL: b""}.get(kind, unescaped)

        self.surfaces = pa.array(
            map(decode_piece, texts, kinds.tolist()), pa.large_binary()
        )
        self.is_byte, self.is_control = kinds == _BYTE, kinds == _CONTROL
        self.starts_word = np.array([text.startswith(SPACE_MARK) for text in texts])


def _validate_supported_model(
    trainer: dict,
    normaliser: dict,
    denormaliser: dict,
    kinds: np.ndarray,
    vocab: dict[str, int],
) -> None:
    requirements = {
        "use BPE": trainer.get(_ALGORITHM) == _BPE,
        "fall back on bytes": trainer.get(_BYTE_FALLBACK),
        "map no characters": not any(
            s.get(_CHARACTER_MAP) for s in (normaliser, denormaliser)
        ),
        "keep repeated spaces": not normaliser.get(_SQUEEZE_SPACES, True),
        "mark spaces": normaliser.get(_ESCAPE_SPACES, True) and SPACE_MARK in vocab,
        "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
        "have no piece across words": all(
            SPACE_MARK not in t.lstrip(SPACE_MARK) for t in vocab
        ),
        "have its pieces' characters as pieces": set("".join(vocab)) <= vocab.keys(),
        "have no user-defined or unused pieces": set(kinds)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if unmet := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"the model must {' and '.join(unmet)}")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
