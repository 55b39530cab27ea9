"""Span-level language identification.

A word's script determines its candidate languages. A naive Bayes model over character trigrams
and whole words scores each candidate, and Viterbi decoding then labels all words jointly, with a
penalty for each language switch.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from marketlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    build_struct_list_array,
)
from marketlens.llm.tasks import (
    ColumnBatch,
    add_text_columns,
    collect_bounded,
    map_partitions,
    texts_by_label,
)
from marketlens.llm.words import (
    NORMALIZATION_TABLE,
    CharacterLookupTable,
    TextBlock,
    hash_words,
)

UNDETERMINED = "und"

# The main Unicode ranges of each script. All other letters share one catch-all script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# A language is a candidate for a script if at least this fraction of its training words use it.
MIN_SCRIPT_SHARE = 0.01

# The model stores two bytes per hash bucket and language, so this caps its size at 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS

# Scores are fixed-point integers (this many units per nat), so sums are order-independent.
_SCORE_SCALE = 16
_IMPOSSIBLE_SCORE = -(1 << 24)
_SMOOTHING = 0.05
_WORDS_PER_LANE = 128

_NO_LETTER, _ACCENT, _OTHER_SCRIPT = range(3)
_SCRIPT_CODES = {name: code for code, name in enumerate(SCRIPTS, _OTHER_SCRIPT + 1)}
_NUM_SCRIPT_CODES = _OTHER_SCRIPT + 1 + len(SCRIPTS)


def _script_code(character: str) -> int:
    if not character.isalpha():
        return _ACCENT if unicodedata.category(character)[0] == "M" else _NO_LETTER
    for name, ranges in SCRIPTS.items():
        if any(first <= ord(character) <= last for first, last in ranges):
            return _SCRIPT_CODES[name]
    return _OTHER_SCRIPT


_SCRIPT_TABLE = CharacterLookupTable(_script_code)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language bucket ``scores`` and script mask (``writes``), by descending word count."""

    languages: tuple[str, ...]
    scores: np.ndarray
    writes: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the model on all rows with a non-null ``lang``. Duplicate rows count each time.

    If the labelled texts contain no letters, the model has no languages. Raises an error if there
    are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = docs.where(isnotnull("lang")).select(
        col("lang").cast("string"), col("text").cast("string")
    )
    labels = collect_bounded(
        labelled_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    names = sorted(row.lang for row in labels)
    table = (
        map_partitions(
            labelled_df,
            partial(_count_features, names=names),
            "lang short, item int, n long",
        )
        .groupBy("lang", "item")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(names), _NUM_BUCKETS + _NUM_SCRIPT_CODES))
    counts[table["lang"].to_numpy(), table["item"].to_numpy()] = table["n"].to_numpy()

    n_words = counts[:, _NUM_BUCKETS:].sum(axis=1)
    order = np.argsort(-n_words, kind="stable")[: np.count_nonzero(n_words)]
    feature_counts, script_counts = np.hsplit(counts[order], [_NUM_BUCKETS])
    frequencies = feature_counts / feature_counts.sum(axis=1, keepdims=True)
    # Smooth towards the mean of all languages so unseen features don't favour low-resource ones.
    background = frequencies.sum(axis=0) / max(len(order), 1) + 1e-12
    scores = np.log((1 - _SMOOTHING) * frequencies / background + _SMOOTHING)
    return LanguageModel(
        tuple(names[i] for i in order),
        np.rint(_SCORE_SCALE * scores).astype(np.int16),
        script_counts >= MIN_SCRIPT_SHARE * n_words[order, None],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, based only on ``text``.

    ``lang_spans`` lists the single-language spans, from first to last letter, as end-exclusive code
    point offsets. Each language switch costs ``switch_penalty`` nats. ``lang_pred`` is the language
    with the most letters and ``score`` is its fraction of all letters. Letters in a script unknown
    to the model count towards no language, and ties are broken by the model's language order.

    Null texts and texts without letters get "und", a score of 0 and no spans, as do all texts if
    the model has no languages. Rows are processed independently and without truncation, so
    duplicate rows get identical results and there is no shuffle. Empty input gives empty output.
    """
    penalty = round(switch_penalty * _SCORE_SCALE)
    if not 0 <= penalty < -_IMPOSSIBLE_SCORE // 2:
        raise ValueError("switch_penalty is out of range")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(
        docs,
        lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
        "lang_pred string, score double, "
        "lang_spans array<struct<lang: string, start: int, end: int>>",
    )


def viterbi_decode(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Return the Viterbi path through ``scores`` (labels x words), per sequence in ``bounds``."""
    n_words = scores.shape[1]
    is_start = np.zeros(n_words, bool)
    is_start[bounds[bounds < n_words]] = True
    trellis = _viterbi_forward(scores, is_start, penalty)

    # If a label is more than the penalty behind, switching from the best label scores higher.
    is_switch = np.roll(trellis, 1, axis=1) < -penalty
    backptrs = np.maximum.accumulate(
        np.where(is_switch | is_start, np.arange(n_words), 0), axis=1
    )
    labels = np.full(n_words, -1)
    span_ends = bounds[1:][np.diff(bounds) > 0] - 1
    while len(span_ends):
        best_labels = trellis[:, span_ends].argmax(axis=0)
        span_starts = backptrs[best_labels, span_ends]
        labels[span_starts] = best_labels
        span_ends = span_starts[~is_start[span_starts]] - 1
    span_starts = np.flatnonzero(labels >= 0)
    return np.repeat(labels[span_starts], np.diff(span_starts, append=n_words))


def _viterbi_forward(
    scores: np.ndarray, is_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each label and word, relative to that word's best label.

    The words are split into fixed-size lanes that are processed together as a vector. A lane is
    recomputed whenever its initial state changes. No label stays more than the penalty behind for
    long, so this converges in one or two passes regardless of text length.
    """
    n_labels, n_words = scores.shape
    n_lanes = -(-n_words // _WORDS_PER_LANE)
    pad = (0, -n_words % _WORDS_PER_LANE)
    steps = (
        np.pad(scores, ((0, 0), pad))
        .reshape(n_labels, n_lanes, -1)
        .transpose(2, 0, 1)
        .copy()
    )
    floors = (
        np.where(np.pad(is_start, pad), 0, -penalty)
        .astype(np.int32)
        .reshape(n_lanes, -1)
        .T
    )
    trellis = np.zeros_like(steps)
    init_states = np.zeros((n_labels, n_lanes), steps.dtype)
    stale = np.arange(n_lanes)
    while len(stale):
        state = init_states[:, stale]
        lane_scores = steps.take(stale, axis=2)
        floor = floors[:, stale]
        for step in range(_WORDS_PER_LANE):
            state = np.maximum(state, floor[step]) + lane_scores[step]
            lane_scores[step] = state = state - state.max(axis=0)
        trellis[:, :, stale] = lane_scores
        stale = 1 + np.flatnonzero(
            (trellis[-1, :, :-1] != init_states[:, 1:]).any(axis=0)
        )
        init_states[:, stale] = trellis[-1][:, stale - 1]
    return trellis.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]


class _ScriptWords:
    """A batch of texts tokenized into words: runs of same-script letters and their combining marks.

    Each Han character is its own word. ``trigrams`` holds one hash bucket per character and
    ``wholes`` holds one per word.
    """

    def __init__(self, block: TextBlock) -> None:
        scripts = _SCRIPT_TABLE[block.points]
        if (accents := scripts == _ACCENT).any():
            scripts[accents] = _NO_LETTER
            scripts = scripts[
                np.maximum.accumulate(np.where(accents, 0, np.arange(len(scripts))))
            ]
        run_starts = np.flatnonzero(
            run_start_mask(scripts) | (scripts == _SCRIPT_CODES["Han"])
        )
        word_runs = np.flatnonzero(scripts[run_starts])
        self.starts = run_starts[word_runs]
        self.ends = run_starts[word_runs + 1]
        self.lengths = self.ends - self.starts
        self.scripts = scripts[self.starts]
        self.bounds = self.starts.searchsorted(block.bounds)

        letters = NORMALIZATION_TABLE[block.points[scripts > 0]].astype(np.int64)
        self.first_letters = lengths_to_offsets(self.lengths)[:-1]
        left = np.roll(letters, 1)
        right = np.roll(letters, -1)
        left[self.first_letters] = right[self.first_letters - 1] = 0
        self.trigrams = _hash_to_bucket(
            (left << 42 | letters << 21 | right).view(np.uint64) * GOLDEN_RATIO_64
        )
        self.wholes = _hash_to_bucket(hash_words(letters, self.lengths))


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _count_features(
    batches: Iterable[pa.RecordBatch], names: list[str]
) -> Iterator[ColumnBatch]:
    """Count a partition's features per language. Script indices follow the hash bucket indices."""
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + _NUM_SCRIPT_CODES, np.int64))
    for batch in batches:
        codes = pc.index_in(batch["lang"], pa.array(names, pa.string()))
        for code, texts in texts_by_label(batch.append_column("code", codes), "code"):
            words = _ScriptWords(TextBlock(texts))
            for features in (
                words.trigrams,
                words.wholes,
                _NUM_BUCKETS + words.scripts,
            ):
                np.add.at(counts[code], features, 1)
    for code, lang_counts in counts.items():
        features = np.flatnonzero(lang_counts)
        yield {
            "lang": np.full(len(features), code),
            "item": features,
            "n": lang_counts[features],
        }


def _score_words(
    words: _ScriptWords, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate languages for the words' scripts, and their per-word scores."""
    is_candidate = model.writes[:, np.unique(words.scripts)].any(axis=1)
    # Always include the first language as the fallback for texts in unknown scripts.
    candidates = np.union1d(np.flatnonzero(is_candidate), [0])
    is_unknown_script = ~model.writes.any(axis=0)[words.scripts]
    scores = np.empty((len(candidates), len(words.starts)), np.int32)
    for row, language in enumerate(candidates):
        weights = model.scores[language]
        sums = np.add.reduceat(
            weights.take(words.trigrams).astype(np.int64), words.first_letters
        )
        sums = (sums + weights.take(words.wholes)).clip(
            _IMPOSSIBLE_SCORE // 2, -_IMPOSSIBLE_SCORE
        )
        scores[row] = np.where(
            model.writes[language, words.scripts], sums, 2 * _IMPOSSIBLE_SCORE
        )
    scores[:, is_unknown_script] = 0
    return candidates, scores


def _identify_batch(
    texts: list[str], model: LanguageModel, penalty: int
) -> ColumnBatch:
    block = TextBlock(texts)
    words = _ScriptWords(block)
    if not (model.languages and len(words.starts)):
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "lang_spans": []}
        return {name: [value] * len(texts) for name, value in defaults.items()}

    candidates, scores = _score_words(words, model)
    labels = candidates[viterbi_decode(scores, words.bounds, penalty)]
    text_ids = parent_indices(words.bounds)
    n_letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        n_letters,
        (text_ids, labels),
        words.lengths * model.writes[labels, words.scripts],
    )
    totals = np.bincount(text_ids, words.lengths, len(texts))

    names = pa.array([*model.languages, UNDETERMINED])
    first_words = np.flatnonzero(run_start_mask(text_ids, labels))
    last_words = np.append(first_words[1:], len(labels)) - 1
    spans = {
        "lang": names.take(labels[first_words]),
        "start": words.starts[first_words] - block.bounds[text_ids[first_words]],
        "end": words.ends[last_words] - block.bounds[text_ids[first_words]],
    }
    return {
        "lang_pred": names.take(
            np.where(totals > 0, n_letters.argmax(axis=1), len(names) - 1)
        ),
        "score": n_letters.max(axis=1) / np.maximum(totals, 1),
        "lang_spans": build_struct_list_array(
            first_words.searchsorted(words.bounds), spans
        ),
    }
