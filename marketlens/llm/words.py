"""Vectorised tokenisation and shingling of texts into arrays of offsets and 64-bit hashes."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from marketlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_true_runs,
    mix64,
)


class CharacterLookupTable:
    """A lazily populated cache of a function that maps characters to non-negative integers."""

    def __init__(self, func: Callable[[str], int]) -> None:
        self._rule = func

    @cached_property
    def _known(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, -1, np.int32)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._known.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]):
            self._known[code_point] = self._rule(chr(code_point))
        return self._known.take(code_points)


def _normalize_character(character: str) -> int:
    """Return the case-folded code point of a letter, mark or number, or 0 for a word separator."""
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


NORMALIZATION_TABLE = CharacterLookupTable(_normalize_character)


@dataclass(frozen=True)
class TokenizedWords:
    """Word offsets and hashes for a text block. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return parent_indices(self.bounds)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of each ``size``-word shingle within a text."""
        num_windows = max(len(self.hashes) - size + 1, 0)
        window_hashes = np.zeros(num_windows, np.uint64)
        for offset in range(size):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += self.hashes[offset : offset + num_windows]
        start_indices = np.flatnonzero(
            self.owners[:num_windows] == self.owners[size - 1 :]
        )
        return start_indices, mix64(window_hashes[start_indices])


class TextBlock:
    """Texts concatenated into a code point array, newline-terminated so no word spans two texts."""

    def __init__(self, texts: Sequence[str]) -> None:
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, "<u4").astype(np.int64)
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])

    def words(self) -> TokenizedWords:
        """Tokenise into runs of letters and digits, hashed case-insensitively."""
        normalized = NORMALIZATION_TABLE[self.points]
        return self.runs(normalized > 0, normalized)

    def runs(self, mask: np.ndarray, values: np.ndarray) -> TokenizedWords:
        """Tokenise into runs of characters where ``mask`` is true, hashed by their ``values``."""
        starts, ends = find_true_runs(mask)
        hashes = hash_words(values[mask], ends - starts)
        return TokenizedWords(
            starts, ends, hashes, np.searchsorted(starts, self.bounds)
        )


def hash_words(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty words, given their concatenated code points and their lengths."""
    position_encoded = (
        concat_ranges(0, lengths) << sys.maxunicode.bit_length() | code_points
    )
    return np.add.reduceat(mix64(position_encoded), lengths_to_offsets(lengths)[:-1])
