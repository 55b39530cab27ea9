"""Corpus-wide deduplication of lines or paragraphs, keeping the first occurrence."""

from __future__ import annotations

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline, isnull, min_by, struct

from marketlens.functions.columns import ColumnOrName, as_column
from marketlens.llm.arrays import lengths_to_offsets, build_struct_list_array
from marketlens.llm.documents import DOC_KEY, remove_spans, key_columns
from marketlens.llm.tasks import ColumnBatch, add_text_columns
from marketlens.llm.words import CharacterLookupTable, TextBlock, TokenizedWords
from marketlens.operators.joins import lookup
from marketlens.session import materialize

# Sentence and clause terminators. Only the WIDE_ variants apply without a following space.
SENTENCE_ENDS = ".!?…؟।"
WIDE_SENTENCE_ENDS = "。！？"
CLAUSE_ENDS = ",;:،"
WIDE_CLAUSE_ENDS = "，、；："

# Sentences with more words than this are split into clauses, each treated as a sentence.
LONG_SENTENCE_WORDS = 32

# Offset from a terminator to the start of the next sentence or clause; 0 for other characters.
_SENTENCE_STEP = CharacterLookupTable(
    lambda c: 2 if c in SENTENCE_ENDS else c in WIDE_SENTENCE_ENDS
)
_CLAUSE_STEP = CharacterLookupTable(
    lambda c: 2 if c in CLAUSE_ENDS else c in WIDE_CLAUSE_ENDS
)

_DIGEST_COLUMNS = ["high", "low"]


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    rank: ColumnOrName = "doc_id",
    min_words: int = 5,
    sentence_words: int | None = 8,
    boilerplate_count: int = 10,
) -> DataFrame:
    """Deduplicate each "line" or "paragraph" across the corpus, keeping its first occurrence.

    Adds ``kept_text`` and ``removed_spans`` (merged spans, as end-exclusive code point offsets into
    the original text). Units are compared by their words, ignoring case, punctuation and
    whitespace. Paragraphs are separated by lines with no words.

    Units with fewer than ``min_words`` words can repeat by chance. Their duplicates are removed
    only if the unit occurs at least ``boilerplate_count`` times in the corpus, or is part of a run
    of consecutive units that has at least ``min_words`` words and occurred earlier. Lines with no
    words don't break such a run and are removed with it.

    A passage pasted into the middle of a line makes that line unique. To catch these, the shortest
    window of sentences with at least ``sentence_words`` words, starting at each sentence, is also
    hashed as a unit. Very long sentences are split into clauses. Pass None to disable this.

    Occurrences are ordered by ``rank``, then ``doc_id`` (both ascending, nulls last), then text
    hash and offset. Rows with the same id and text are treated as one document and get the same
    result. Null and empty texts are unchanged, texts are never truncated, and empty input gives
    empty output.
    """
    if unit not in ("line", "paragraph"):
        raise ValueError('unit must be "line" or "paragraph"')
    units_df = add_text_columns(
        docs.select(*key_columns(), as_column(rank).alias("rank"), "text"),
        partial(
            _hash_units,
            unit=unit,
            min_words=max(min_words, 1),
            sentence_words=sentence_words,
        ),
        "units array<struct<start: int, end: int, high: long, low: long, short: boolean>>",
    ).select(*DOC_KEY, "rank", inline("units"))

    # Nearly all units are unique. Counting by half of the digest filters them out cheaply.
    repeated_hashes_df = (
        units_df.groupBy("high").count().where(col("count") > 1).select("high")
    )
    candidates_df = materialize(
        lookup(units_df, repeated_hashes_df, ["high"], "left_semi")
    )
    location = struct(*DOC_KEY, "start")
    # Deduplicate short units so rows with the same id and text don't inflate the boilerplate count.
    occurrences_df = candidates_df.where(~col("short")).union(
        candidates_df.where("short").distinct()
    )
    earliest_df = occurrences_df.groupBy(*_DIGEST_COLUMNS).agg(
        min_by(location, struct(isnull("rank"), "rank", location)).alias("earliest"),
        (count("*") >= boilerplate_count).alias("boilerplate"),
    )
    duplicates_df = lookup(candidates_df, earliest_df, _DIGEST_COLUMNS, "inner").where(
        (location != col("earliest")) & (~col("short") | col("boilerplate"))
    )
    return remove_spans(docs, duplicates_df, "kept_text", "string")


def _hash_units(
    texts: list[str], unit: str, min_words: int, sentence_words: int | None
) -> ColumnBatch:
    block = TextBlock(texts)
    words = block.words()
    unit_bounds = np.append(0, np.flatnonzero(block.points == ord("\n")) + 1)
    if unit == "paragraph":
        has_words = np.diff(words.starts.searchsorted(unit_bounds)) > 0
        unit_bounds = np.union1d(
            unit_bounds[1:-1][has_words[1:] & ~has_words[:-1]], block.bounds
        )

    spans = np.column_stack((unit_bounds[:-1], unit_bounds[1:]))
    word_counts = np.diff(words.starts.searchsorted(unit_bounds))
    spans = spans[word_counts > 0]
    word_counts = word_counts[word_counts > 0]
    digests = _hash_slices(words.hashes, words.starts.searchsorted(spans))
    windows = _unit_windows(
        word_counts, block.bounds.searchsorted(spans[:, 0], "right"), min_words
    )
    window_spans = np.column_stack(
        (spans[windows[:, 0], 0], spans[windows[:, 1] - 1, 1])
    )
    parts = [(spans, digests), (window_spans, _hash_slices(digests, windows))]
    if sentence_words:
        sentences = _sentence_windows(block, words, unit_bounds, sentence_words)
        word_spans = words.starts.searchsorted(sentences)
        long_enough = word_spans[:, 1] - word_spans[:, 0] >= min_words
        parts.append(
            (
                sentences[long_enough],
                _hash_slices(words.hashes, word_spans[long_enough]),
            )
        )

    spans, digests = map(np.concatenate, zip(*parts))
    is_short = np.pad(word_counts < min_words, (0, len(spans) - len(word_counts)))
    order = spans[:, 0].argsort(kind="stable")
    starts, ends = spans[order].T
    text_ids = block.bounds.searchsorted(starts, "right") - 1
    fields = {
        "start": starts - block.bounds[text_ids],
        "end": np.minimum(ends, block.bounds[text_ids + 1] - 1)
        - block.bounds[text_ids],
        **dict(zip(_DIGEST_COLUMNS, digests[order].T)),
        "short": is_short[order],
    }
    return {"units": build_struct_list_array(starts.searchsorted(block.bounds), fields)}


def _hash_slices(values: np.ndarray, slices: np.ndarray) -> np.ndarray:
    """Return the 128-bit digest of each slice of ``values`` as two int64 halves."""
    buffer = b"".join(
        xxhash.xxh3_128_digest(values[start:stop]) for start, stop in slices.tolist()
    )
    return np.frombuffer(buffer, "<i8").reshape(-1, 2)


def _unit_windows(
    word_counts: np.ndarray, text_ids: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the shortest unit slices with ``min_words`` words that start or end at a short unit.

    If a longer run of units repeats, the windows inside it cover all of its short units.
    """
    word_offsets = lengths_to_offsets(word_counts)
    short_units = np.flatnonzero(word_counts < min_words)
    stops = word_offsets.searchsorted(word_offsets[short_units] + min_words)
    starts = (
        word_offsets.searchsorted(word_offsets[short_units + 1] - min_words, "right")
        - 1
    )
    windows = np.column_stack(
        (np.append(short_units, starts), np.append(stops, short_units + 1))
    )
    windows = windows[(windows[:, 0] >= 0) & (windows[:, 1] <= len(word_counts))]
    return np.unique(
        windows[text_ids[windows[:, 0]] == text_ids[windows[:, 1] - 1]], axis=0
    )


def _sentence_windows(
    block: TextBlock, words: TokenizedWords, unit_bounds: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the shortest span with ``min_words`` words from each sentence start, within a unit."""
    bounds = np.union1d(unit_bounds, _starts_after_punctuation(block, _SENTENCE_STEP))
    is_long = np.diff(words.starts.searchsorted(bounds)) > LONG_SENTENCE_WORDS
    clauses = _starts_after_punctuation(block, _CLAUSE_STEP)
    bounds = np.union1d(
        bounds, clauses[is_long[bounds.searchsorted(clauses, "right") - 1]]
    )
    word_offsets = words.starts.searchsorted(bounds)

    start_indices = np.flatnonzero(np.diff(word_offsets) > 0)
    stop_indices = word_offsets.searchsorted(word_offsets[start_indices] + min_words)
    starts = bounds[start_indices]
    ends = np.append(bounds, bounds[-1] + 1)[stop_indices]
    unit_ids = unit_bounds.searchsorted(starts, "right") - 1
    within_unit = ends <= unit_bounds[unit_ids + 1]
    is_whole_unit = (starts == unit_bounds[unit_ids]) & (
        ends == unit_bounds[unit_ids + 1]
    )
    starts = starts[within_unit & ~is_whole_unit]
    ends = ends[within_unit & ~is_whole_unit]
    # Exclude the trailing newline so the remainder of the line keeps it.
    return np.column_stack((starts, ends - (block.points[ends - 1] == ord("\n"))))


def _starts_after_punctuation(
    block: TextBlock, step_table: CharacterLookupTable
) -> np.ndarray:
    steps = step_table[block.points]
    positions = np.flatnonzero(steps)
    positions = positions[
        (steps[positions] == 1) | (block.points[positions + 1] == ord(" "))
    ]
    return positions + steps[positions]
