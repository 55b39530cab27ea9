"""SentencePiece model parsing and word segmentation over a prefix trie.

Both model types reduce to a forward pass in which the best segmentation of a prefix depends only
on that prefix, so words with a common prefix share that part of the computation.

- A unigram model picks the segmentation with the highest sum of piece scores (Viterbi).
- For a BPE model, a piece sequence is the BPE output if and only if every adjacent pair re-encodes
  to itself (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A step scores zero
  if its pair does and is invalid otherwise, which leaves exactly one path to each prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

from sentencepiece import SentencePieceProcessor

# SentencePiece's whitespace marker. This module uses a literal space internally.
SPACE_MARK = "▁"

# Field numbers, model types and piece types from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_KIND = _MODEL_KIND = _ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)

# An unknown character's penalty relative to the lowest piece score, and its decoded form.
_UNKNOWN_PENALTY = 10
_UNKNOWN_SURFACE = " ⁇ "

# A prefix's last piece and the score of its best segmentation.
_LatticeEdge = tuple[str, float]


class PieceModel:
    """A SentencePiece unigram or BPE model whose pieces do not cross word boundaries."""

    def __init__(self, serialized: bytes) -> None:
        self.serialized = serialized
        self._processor = processor = SentencePieceProcessor(model_proto=serialized)
        piece_types = [
            dict(_iter_proto_fields(piece)).get(_PIECE_KIND, _NORMAL)
            for field_number, piece in _iter_proto_fields(serialized)
            if field_number == _PIECES
        ]
        pieces = [
            processor.id_to_piece(i).replace(SPACE_MARK, " ")
            for i in range(len(piece_types))
        ]
        self._ids = {
            piece: i for i, piece in enumerate(pieces) if piece_types[i] == _NORMAL
        }
        model_type = _parse_submessage(serialized, _TRAINER).get(_MODEL_KIND, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(
            piece_types
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined pieces can be used"
            )
        if any(" " in piece.lstrip(" ") for piece in self._ids):
            raise ValueError("the model has pieces that span several words")

        self._scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in self._ids for start in range(len(piece))
        }
        self._byte_ids = {
            int(p[1:-1], 16): i for i, p in enumerate(pieces) if piece_types[i] == _BYTE
        }
        self._step = (
            self._best_scored if model_type == _UNIGRAM else self._only_possible
        )
        self._stay_apart = lru_cache(maxsize=1 << 18)(self._merging_leaves)

        normalizer = _parse_submessage(serialized, _NORMALIZER)
        self.strips_first_space = any(
            normalizer.get(option, 1)
            for option in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES)
        )
        self.unknown_id = processor.unk_id()
        self.surfaces = [
            _piece_surface(piece, piece_type)
            for piece, piece_type in zip(pieces, piece_types)
        ]

    def __reduce__(self) -> tuple[type, tuple[bytes]]:
        return PieceModel, (self.serialized,)

    def normalize(self, text: str) -> str:
        """Apply the model's normalization, including the dummy prefix space if configured."""
        return self._processor.normalize(text).replace(SPACE_MARK, " ")

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. Sorted input gives a depth-first traversal of the trie.

        ``path`` holds the forward step of each node from the root down. It is truncated to the
        common prefix with the next word, so every trie node is computed only once.
        """
        path: list[_LatticeEdge] = [("", 0.0)]
        prev_word = ""
        for word in sorted_words:
            prefix_len = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                path.append(self._step(word, end, path))
            prev_word = word
            yield self._trace_back(path)

    def _best_scored(
        self, word: str, end: int, path: list[_LatticeEdge]
    ) -> _LatticeEdge:
        """Run one unigram Viterbi step, breaking ties in favour of the longer last piece."""
        best_piece = word[end - 1]
        best_score = path[end - 1][1] + self._scores.get(
            best_piece, self._unknown_score
        )
        start = end - 2
        while start >= 0 and (piece := word[start:end]) in self._endings:
            if (
                piece in self._scores
                and (score := path[start][1] + self._scores[piece]) >= best_score
            ):
                best_piece, best_score = piece, score
            start -= 1
        return best_piece, best_score

    def _only_possible(
        self, word: str, end: int, path: list[_LatticeEdge]
    ) -> _LatticeEdge:
        start = end - 2
        while start >= 0 and (piece := word[start:end]) in self._endings:
            if piece in self._scores and self._stay_apart(path[start][0], piece):
                return piece, 0.0
            start -= 1
        return word[end - 1], 0.0

    def _merging_leaves(self, left: str, right: str) -> bool:
        """Check whether BPE re-encodes the pair to itself, merging by best score, then leftmost."""
        symbols = list(left + right)
        while merges := [
            (-self._scores[merged], pos, merged)
            for pos, merged in enumerate(map(str.__add__, symbols, symbols[1:]))
            if merged in self._scores
        ]:
            _, pos, merged = min(merges)
            symbols[pos : pos + 2] = [merged]
        return symbols == ([left, right] if left else [right])

    def _trace_back(self, path: list[_LatticeEdge]) -> list[int]:
        """Backtrack to token ids. Unknown characters use byte fallback, or one unknown id per run."""
        ids, end = [], len(path) - 1
        while end:
            piece = path[end][0]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += map(
                    self._byte_ids.get, piece.replace(" ", SPACE_MARK).encode()[::-1]
                )
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids[::-1]


def _piece_surface(piece: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {_UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}.get(piece_type, piece).encode()


def _parse_submessage(message: bytes, field_number: int) -> dict[int, int | bytes]:
    return dict(
        _iter_proto_fields(
            b"".join(
                part
                for number, part in _iter_proto_fields(message)
                if number == field_number
            )
        )
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value (integer or bytes) of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        fixed_size = {1: 8, 5: 4}.get(tag & 7)
        value, offset = (
            (fixed_size, offset) if fixed_size else _read_varint(message, offset)
        )
        if tag & 7:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
