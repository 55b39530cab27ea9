"""Quality filtering by the distance of a text's histograms from per-language profiles."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from marketlens.llm.arrays import crosstab, parent_indices, lookup_sorted, mix64
from marketlens.llm.tasks import (
    ColumnBatch,
    add_text_columns,
    collect_bounded,
    map_partitions,
    texts_by_label,
)
from marketlens.llm.words import CharacterLookupTable, TextBlock, TokenizedWords

# Word separators, characters counted as symbols, and ordinary prose punctuation.
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PROSE_MARKS = ".,;:'\"-()’“”–—。、，"

CHARACTER_CLASSES = (
    "space",
    "symbol",
    "prose mark",
    "capital",
    "letter",
    "digit",
    "mark",
    "other",
)
_SPACE, _SYMBOL = range(2)

# Base rules: a text fails if it has too few words, or too many of them in repeated n-grams.
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

MAX_LANGUAGES = 1000

_BASE_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean"
)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    class_matches = (
        character in WHITE_SPACE,
        character in SYMBOLS,
        character in PROSE_MARKS,
        category == "Lu",
        category[0] in "LM",
        category[0] == "N",
        category[0] in "PS",
        True,
    )
    return class_matches.index(True)


_CHARACTER_CLASS_TABLE = CharacterLookupTable(_classify_character)


@dataclass(frozen=True)
class LanguageProfile:
    """Reference character-class and word counts for prose in one language.

    ``common_words`` holds sorted hashes, and ``word_counts`` ends with a count of all other words.
    """

    language: str | None
    class_counts: np.ndarray
    common_words: np.ndarray
    word_counts: np.ndarray


@dataclass(frozen=True)
class DistanceLimit:
    """Maximum allowed distance between a histogram and its language profile.

    Histograms with fewer than ``min_count`` items always pass. Others may exceed ``distance`` by
    a margin for sampling noise: ``scatter`` divided by the square root of the item count.
    """

    distance: float
    scatter: float
    min_count: int

    def allows(self, distances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the histograms that pass."""
        max_distances = self.distance + self.scatter / np.sqrt(np.maximum(counts, 1))
        return (counts < self.min_count) | (distances <= max_distances)


CHARACTER_LIMIT = DistanceLimit(distance=0.18, scatter=0.6, min_count=40)
WORD_LIMIT = DistanceLimit(distance=0.40, scatter=1.0, min_count=50)


def fit_profiles(docs: DataFrame, num_common_words: int = 32) -> list[LanguageProfile]:
    """Count the character classes and most frequent words of each ``lang``, including null.

    Uses every text that passes the base rules and has at most one symbol per ten words. Word
    frequency ties go to the lower hash. More than ``MAX_LANGUAGES`` languages is an error.
    """
    counts = (
        map_partitions(
            docs.select(col("lang").cast("string"), col("text").cast("string")),
            _count_profile_features,
            "lang string, kind string, item long, n long",
        )
        .groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
    )
    # Spark applies the rank limit per task first, so no task receives a language's full vocabulary.
    rank = row_number().over(
        Window.partitionBy("lang", "kind").orderBy(desc("n"), "item")
    )
    max_rank = max(num_common_words, len(CHARACTER_CLASSES))
    top_counts = counts.withColumn("place", rank).where(col("place") <= max_rank)

    counts_by_language: dict[str | None, dict[str, dict[int, int]]] = {}
    for row in collect_bounded(
        top_counts, MAX_LANGUAGES * (2 * max_rank + 1), "counts per language"
    ):
        if row.kind != "word" or row.place <= num_common_words:
            counts_by_language.setdefault(row.lang, {"word": {}}).setdefault(
                row.kind, {}
            )[row.item] = row.n
    return [
        _build_profile(language, counts_by_language[language])
        for language in sorted(counts_by_language, key=str)
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    character_limit: DistanceLimit = CHARACTER_LIMIT,
    word_limit: DistanceLimit = WORD_LIMIT,
) -> DataFrame:
    """Add each text's base metrics, its distances from the nearest profile, and a ``kept`` flag.

    For the base metrics, words are delimited by ASCII whitespace. The metrics are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one),
    ``n_repeat_words`` (words covered by a repeated 5-gram) and ``base_failed``.

    ``char_distance`` and ``word_distance`` are Jensen-Shannon distances, from 0 to 1, to the
    profile whose common words the text uses most. Ties go to the first profile with the lowest
    sum of the two distances. ``nearest_lang`` is that profile's language. A wrong or null ``lang``
    therefore does not penalize a text, and a text stuffed with common words cannot pass as another
    language. ``kept`` is true if the text passes the base rules and both limits. Without profiles,
    the distances and ``nearest_lang`` are null and only the base rules apply.

    Null is treated as empty text, which fails. Each row is evaluated independently on its full
    text, so duplicate rows get identical results and no shuffle is needed. Empty input produces
    empty output.
    """

    def evaluate_batch(texts: list[str]) -> ColumnBatch:
        block = TextBlock(texts)
        metrics, class_counts = _compute_base_metrics(texts, block)
        passed = ~metrics["base_failed"]
        if not profiles:
            nulls = pa.nulls(len(texts))
            return {**metrics, "kept": passed} | dict.fromkeys(_DISTANCE_COLUMNS, nulls)

        words = block.words()
        char_distances = np.array(
            [js_distance(class_counts, p.class_counts) for p in profiles]
        )
        word_distances, uncommon_counts = np.stack(
            [_compare_words(words, p) for p in profiles], axis=1
        )
        nearest = np.lexsort(
            (char_distances + word_distances, uncommon_counts), axis=0
        )[0], np.arange(len(texts))
        passed &= character_limit.allows(
            char_distances[nearest], class_counts.sum(axis=1)
        )
        passed &= word_limit.allows(word_distances[nearest], np.diff(words.bounds))
        distance_values = (
            [profiles[i].language for i in nearest[0]],
            char_distances[nearest],
            word_distances[nearest],
        )
        return {**metrics, "kept": passed} | dict(
            zip(_DISTANCE_COLUMNS, distance_values)
        )

    distance_schema = "nearest_lang string, char_distance double, word_distance double"
    return add_text_columns(
        docs, evaluate_batch, f"{_BASE_METRICS_SCHEMA}, kept boolean, {distance_schema}"
    )


_DISTANCE_COLUMNS = ("nearest_lang", "char_distance", "word_distance")


def js_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return each row's base-2 Jensen-Shannon distance from ``expected``; 1 if either is empty."""
    totals = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(totals, 1)
    q = expected / max(expected.sum(), 1)
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.where(
        (totals[:, 0] > 0) & expected.any(), np.sqrt(divergence.clip(0, 1)), 1.0
    )


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _compare_words(
    words: TokenizedWords, profile: LanguageProfile
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word distance from the profile and its out-of-vocabulary word count."""
    bins = lookup_sorted(profile.common_words, words.hashes.view(np.int64))
    counts = crosstab(
        words.owners, bins, (len(words.bounds) - 1, len(profile.word_counts))
    )
    return js_distance(counts, profile.word_counts), counts[:, -1]


def _compute_base_metrics(
    texts: list[str], block: TextBlock
) -> tuple[ColumnBatch, np.ndarray]:
    """Return the base metrics and the character-class counts of each text."""
    char_classes = _CHARACTER_CLASS_TABLE[block.points]
    counts = crosstab(
        parent_indices(block.bounds), char_classes, (len(texts), len(CHARACTER_CLASSES))
    )
    counts[:, _SPACE] -= 1
    words = block.runs(char_classes != _SPACE, block.points)
    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeated_words(words)
    is_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    metrics = {
        "n_words": n_words,
        "word_chars": counts.sum(axis=1) - counts[:, _SPACE],
        "n_symbols": counts[:, _SYMBOL],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS) | is_repetitive,
    }
    return metrics, counts


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedWords) -> np.ndarray:
    starts, hashes = words.shingles(REPEAT_WINDOW)
    per_text_hashes = hashes + mix64(words.owners[starts])
    _, ngram_ids, occurrences = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[starts[occurrences[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return np.bincount(words.owners[is_repeated], minlength=len(words.bounds) - 1)


def _count_profile_features(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        hashes_by_language: dict[str | None, list[np.ndarray]] = {}
        for language, texts in texts_by_label(batch, "lang"):
            block = TextBlock(texts)
            metrics, class_counts = _compute_base_metrics(texts, block)
            is_prose = ~metrics["base_failed"] & (
                10 * metrics["n_symbols"] <= metrics["n_words"]
            )
            if is_prose.any():
                words = block.words()
                hashes_by_language.setdefault(language, []).append(
                    words.hashes[is_prose[words.owners]]
                )
                totals = class_counts[is_prose].sum(axis=0)
                yield _build_count_columns(
                    language, "class", np.arange(len(totals)), totals
                )
        while hashes_by_language:
            language, hash_chunks = hashes_by_language.popitem()
            word_hashes, counts = np.unique(
                np.concatenate(hash_chunks).view(np.int64), return_counts=True
            )
            yield _build_count_columns(language, "word", word_hashes, counts)
            yield _build_count_columns(language, "all words", [0], [counts.sum()])


def _build_count_columns(
    language: str | None, kind: str, items: np.ndarray, counts: np.ndarray
) -> ColumnBatch:
    labels = {"lang": pa.scalar(language, pa.string()), "kind": pa.scalar(kind)}
    return {name: pa.repeat(label, len(items)) for name, label in labels.items()} | {
        "item": items,
        "n": counts,
    }


def _build_profile(
    language: str | None, counts_by_kind: dict[str, dict[int, int]]
) -> LanguageProfile:
    common_words = sorted(counts_by_kind["word"])
    word_counts = [counts_by_kind["word"][word] for word in common_words]
    return LanguageProfile(
        language,
        np.array(
            [
                counts_by_kind["class"][class_id]
                for class_id in range(len(CHARACTER_CLASSES))
            ]
        ),
        np.array(common_words, np.int64),
        np.array([*word_counts, counts_by_kind["all words"][0] - sum(word_counts)]),
    )
