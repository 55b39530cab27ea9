"""License notice detection that is independent of line wrapping and position in the text.

Notices are grouped by length. For each group, the text is scanned with sliding windows that
overlap by 50%, so every occurrence is fully contained in some window. MinHash LSH retrieves the
candidate notices for a window, and each candidate is verified by exact shingle containment.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from marketlens.llm.arrays import lengths_to_offsets, lookup_sorted, mix64
from marketlens.llm.license_notices import COMMON_NOTICES, Notice
from marketlens.llm.tasks import ColumnBatch, add_text_columns
from marketlens.llm.weighted_minhash import band_keys
from marketlens.llm.words import TextBlock

# The index is broadcast, so cap the number of notices and their total length.
MAX_NOTICES = 2000
MAX_NOTICE_CHARACTERS = 10_000_000

# Maximum length of an occurrence relative to its notice, allowing for inserted names and dates.
_MAX_MATCH_LENGTH_RATIO = 1.25


class _Template(NamedTuple):
    number: int
    license: str
    shingles: np.ndarray


class _Match(NamedTuple):
    template: _Template
    shared: int
    places: np.ndarray


def required_bands(similarity: float, band_rows: int, miss_rate: float) -> int:
    """Return the LSH band count that limits false negatives to ``miss_rate``.

    ``similarity`` is the Jaccard similarity of the sets that should collide.
    """
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_rows)))


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = COMMON_NOTICES,
    containment: float = 0.8,
    shingle_words: int = 3,
    band_rows: int = 2,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Add a sorted, distinct ``licenses`` column and the supporting ``license_matches``.

    A notice matches when a window contains at least the fraction ``containment`` of its word
    shingles, ignoring case, punctuation and line breaks. The number of LSH bands is chosen so that
    the false negative probability for such a window is at most ``miss_rate``. Each match has the
    ``license``, the ``notice`` index, its ``containment``, and ``start`` and ``end`` code point
    offsets. When matches mostly overlap, as with versions of one license, the one with the highest
    count of matched minus missing shingles is kept, with ties broken by notice order.

    Null and empty texts have no matches. Rows are scanned independently and without truncation, so
    duplicate rows get identical results and there is no shuffle. Empty input gives empty output.
    """
    if (
        len(notices) > MAX_NOTICES
        or sum(len(n.text) for n in notices) > MAX_NOTICE_CHARACTERS
    ):
        raise ValueError(
            "too many notices for one scan; scan for them in several parts"
        )
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    by_stride = defaultdict(list)
    for notice_id, notice in enumerate(notices):
        _, shingles = TextBlock([notice.text]).words().shingles(shingle_words)
        if not len(shingles):
            raise ValueError(f"notice {notice_id} has fewer than {shingle_words} words")
        stride = 2 ** math.ceil(math.log2(_MAX_MATCH_LENGTH_RATIO * len(shingles)))
        by_stride[stride].append(
            _Template(notice_id, notice.license, np.unique(shingles))
        )
    broadcast_indexes = docs.sparkSession.sparkContext.broadcast(
        [
            _BandIndex(*group, containment, band_rows, miss_rate)
            for group in by_stride.items()
        ]
    )
    return add_text_columns(
        docs,
        lambda texts: _scan(texts, broadcast_indexes.value, shingle_words),
        "licenses array<string>, license_matches "
        "array<struct<license: string, notice: int, containment: double, start: int, end: int>>",
    )


class _BandIndex:
    """MinHash LSH index of the notices matched against windows of ``2 * stride`` shingles."""

    def __init__(
        self,
        stride: int,
        templates: list[_Template],
        containment: float,
        band_rows: int,
        miss_rate: float,
    ) -> None:
        self._stride, self._templates = stride, templates
        sizes = np.array([len(template.shingles) for template in templates])
        self._needed = np.ceil(containment * sizes - 1e-9)
        # Lower bound on the Jaccard similarity between a notice and a window that matches it.
        min_similarity = (self._needed / (2 * stride + sizes - self._needed)).min()
        self._bands = required_bands(min_similarity, band_rows, miss_rate)
        self._seeds = mix64(np.arange(self._bands * band_rows))
        self._vocabulary = np.unique(np.concatenate([t.shingles for t in templates]))
        self._keys = np.array([self._sign(template.shingles) for template in templates])

    def matches(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield (text index, match) per verified match. ``bounds`` delimits the texts' shingles."""
        for text_id, start, end in self._windows(shingles, bounds):
            window = shingles[start:end]
            for candidate in np.flatnonzero(
                (self._keys == self._sign(window)).any(axis=1)
            ):
                template = self._templates[candidate]
                is_match = lookup_sorted(template.shingles, window) < len(
                    template.shingles
                )
                if (n_matched := len(np.unique(window[is_match]))) >= self._needed[
                    candidate
                ]:
                    yield text_id, _Match(
                        template, n_matched, start + np.flatnonzero(is_match)
                    )

    def _windows(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield [text index, start, end] for each window with enough indexed shingles to match."""
        hits = np.flatnonzero(
            lookup_sorted(self._vocabulary, shingles) < len(self._vocabulary)
        )
        text_starts = bounds[bounds.searchsorted(hits, "right") - 1]
        stride_starts = hits - (hits - text_starts) % self._stride
        starts = np.union1d(
            stride_starts, np.maximum(stride_starts - self._stride, text_starts)
        )
        text_ids = bounds.searchsorted(starts, "right") - 1
        ends = np.minimum(starts + 2 * self._stride, bounds[text_ids + 1])
        has_enough_hits = (
            hits.searchsorted(ends) - hits.searchsorted(starts) >= self._needed.min()
        )
        return iter(np.column_stack((text_ids, starts, ends))[has_enough_hits].tolist())

    def _sign(self, shingles: np.ndarray) -> np.ndarray:
        chunks = np.split(shingles, range(256, len(shingles), 256))
        minhashes = [
            mix64(chunk[:, None] ^ self._seeds).min(axis=0) for chunk in chunks
        ]
        return band_keys(np.min(minhashes, axis=0), self._bands)


def _scan(
    texts: list[str], indexes: list[_BandIndex], shingle_words: int
) -> ColumnBatch:
    block = TextBlock(texts)
    words = block.words()
    first_words, shingles = words.shingles(shingle_words)
    bounds = lengths_to_offsets(
        np.bincount(words.owners[first_words], minlength=len(texts))
    )
    matches_by_text: list[list[_Match]] = [[] for _ in texts]
    for index in indexes:
        for text_id, match in index.matches(shingles, bounds):
            matches_by_text[text_id].append(match)

    license_matches = [
        [
            {
                "license": template.license,
                "notice": template.number,
                "containment": n_matched / len(template.shingles),
                "start": words.starts[first_words[positions[0]]] - text_start,
                "end": words.ends[first_words[positions[-1]] + shingle_words - 1]
                - text_start,
            }
            for template, n_matched, positions in _suppress_overlapping_matches(matches)
        ]
        for matches, text_start in zip(matches_by_text, block.bounds)
    ]
    licenses = [
        sorted({match["license"] for match in matches}) for matches in license_matches
    ]
    return {"licenses": licenses, "license_matches": license_matches}


def _suppress_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    """Drop matches at least half covered by better ones, and return the rest in text order."""

    def sort_key(match: _Match) -> tuple[int, int, int]:
        n_missing = len(match.template.shingles) - match.shared
        return n_missing - match.shared, match.template.number, np.ptp(match.places)

    selected, covered = [], set()
    for match in sorted(matches, key=sort_key):
        positions = set(match.places.tolist())
        if 2 * len(positions & covered) < len(positions):
            selected.append(match)
            covered |= positions
    return sorted(selected, key=lambda match: match.places[0])
