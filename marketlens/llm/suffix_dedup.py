"""Exact substring deduplication using sharded suffix arrays.

A suffix array only finds repeats within its shard, so equal substrings must be co-partitioned.
Each window of the target length has an *anchor* (minimizer), its short substring with the lowest
hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal windows have equal anchors, and
texts are split into pieces by anchor. Pieces with a unique anchor can't repeat and are never
shuffled, and identical pieces are deduplicated into one row with a count before sorting.

The pieces of a skewed anchor are salted across several shards. Each shard emits their distinct
windows to another round, which uses longer anchors to separate them.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from marketlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    find_true_runs,
    mix64,
)
from marketlens.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, remove_spans, key_columns
from marketlens.llm.induced_sort import SENTINEL, sort_suffixes
from marketlens.llm.spill import spill, memmap_zeros
from marketlens.llm.tasks import (
    CHUNK_BYTES,
    ColumnBatch,
    as_bytes,
    chunk_slices,
    map_partitions,
)
from marketlens.operators.joins import lookup
from marketlens.session import materialize, materialize_with_cleanup

# A piece is keyed by the 128-bit hash of its bytes.
_PIECE_KEY = ["piece_high", "piece_low"]
_TEXT_KEY = [*DOC_KEY, "origin"]

# An anchor with at most this many occurrences is grouped by one of the text regions containing it,
# which keeps a duplicated passage in one piece. A more frequent anchor gets its own group.
_FEW = 32
_STRETCH_BITS = 14

# Number of windows whose hashes fit in the CPU cache.
_CACHED_WINDOWS = 12_000

_SEPARATOR = SENTINEL + 1
_FIRST_BYTE = SENTINEL + 2


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 3 << 20,
    group_pieces: int = 512,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Adds ``kept_bytes`` (binary, since a span may split a multi-byte character) and
    ``removed_spans`` (maximal runs, as end-exclusive offsets into the UTF-8 text). All occurrences
    are removed, within or across texts, overlapping or not. Substrings never span two texts.

    Duplicate rows count as repeats. Null and empty texts are unchanged, null ids need no special
    handling, and empty input gives empty output. Texts of any length are sorted in full, since a
    shard need not fit in memory.

    ``shard_bytes`` is the mean shard size, and groups with more than ``group_pieces`` distinct
    pieces are salted. Neither affects the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    full_text_cols = (
        lit(0).alias("origin"),
        lit(1).alias("copies"),
        col("text").cast("binary"),
    )
    texts = docs.select(*key_columns(), *full_text_cols)
    anchor_bytes = -(-length // 2)
    find_spans = partial(
        _find_repeated_spans, texts, length, anchor_bytes, shard_bytes, group_pieces
    )
    return remove_spans(
        docs,
        materialize_with_cleanup(docs.sparkSession, find_spans),
        "kept_bytes",
        "binary",
    )


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_bytes: int,
    shard_bytes: int,
    group_pieces: int,
) -> DataFrame:
    """Return ``DOC_KEY``, ``start`` and ``end`` of the repeated spans in texts with one copy.

    Each row of ``texts`` holds the ``text`` starting at offset ``origin`` and represents ``copies``
    occurrences.
    """
    candidates_df = materialize(_find_candidate_pieces(texts, length, anchor_bytes))
    pieces_df = candidates_df.groupBy("group", *_PIECE_KEY, "text").agg(
        F.sum("copies").alias("copies")
    )
    skewed_groups_df = pieces_df.groupBy("group").agg(
        ceil(count("*") / group_pieces).alias("salts")
    )
    # Skip salting once the anchor covers the window: all pieces in a group contain the same string.
    skewed_groups_df = skewed_groups_df.where(
        (col("salts") > 1) & lit(anchor_bytes < length)
    )
    pieces_df = materialize(
        lookup(pieces_df, skewed_groups_df, ["group"]).fillna(1, "salts")
    )

    num_shards = (
        pieces_df.select(F.sum(F.length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    runs_df = materialize(
        map_partitions(
            pieces_df.repartition(num_shards, "group", pmod("piece_low", "salts")),
            partial(_find_shard_repeats, length=length),
            "piece_high long, piece_low long, start int, end int, copies long, text binary",
        )
    )
    repeats_df = runs_df.where(isnull("text")).select(*_PIECE_KEY, "start", "end")
    unresolved_df = (
        runs_df.where(isnotnull("text")).drop("end").toDF(*_TEXT_KEY, "copies", "text")
    )
    if not unresolved_df.isEmpty():
        next_anchor_bytes = length - (length - anchor_bytes) // 16
        repeats_df = repeats_df.union(
            _find_repeated_spans(
                unresolved_df, length, next_anchor_bytes, shard_bytes, group_pieces
            )
        )

    span_cols = [(col("offset") + col(name)).alias(name) for name in ("start", "end")]
    return (
        candidates_df.where(col("copies") == 1)
        .join(repeats_df, _PIECE_KEY)
        .select(*DOC_KEY, *span_cols)
    )


def _find_candidate_pieces(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the pieces that may repeat. Equal windows always fall in pieces of the same group."""
    texts = texts.where(F.length("text") >= length)
    anchor_runs_df = materialize(
        map_partitions(
            texts,
            partial(_compute_anchor_runs, length=length, anchor_bytes=anchor_bytes),
            f"{DOC_KEY_SCHEMA}, origin int, start int, end int, anchor long, hits long",
        )
    )
    region_hash = xxhash64(*_TEXT_KEY, shiftright("start", _STRETCH_BITS))
    group_key = when(count("*") <= _FEW, F.min(region_hash)).otherwise(col("anchor"))
    repeated_anchors_df = (
        anchor_runs_df.groupBy("anchor")
        .agg(F.sum("hits").alias("occurrences"), group_key.alias("group"))
        .where(col("occurrences") > 1)
    )
    candidate_spans_df = (
        lookup(anchor_runs_df, repeated_anchors_df, ["anchor"], "inner")
        .groupBy(*_TEXT_KEY)
        .agg(sort_array(collect_set(array("start", "end", "group"))).alias("parts"))
    )
    return map_partitions(
        lookup(texts, candidate_spans_df, _TEXT_KEY, "inner"),
        partial(_extract_pieces, length=length),
        f"{DOC_KEY_SCHEMA}, copies long, offset int, group long, piece_high long, piece_low long, "
        "text binary",
    )


def _compute_anchor_runs(
    batches: Iterable[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[ColumnBatch]:
    """Yield one row per run of windows sharing an anchor; ``hits`` counts its occurrences."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            texts = as_bytes(batch["text"][chunk])
            offsets = lengths_to_offsets([len(text) for text in texts])
            anchor_positions, hashes = _window_anchors(
                b"".join(texts), length, anchor_bytes
            )

            window_ends = offsets[1:] - length + 1
            starts = np.union1d(
                np.flatnonzero(run_start_mask(anchor_positions)), offsets[:-1]
            )
            text_indices = offsets.searchsorted(starts, "right") - 1
            within_text = starts < window_ends[text_indices]
            starts, text_indices = starts[within_text], text_indices[within_text]
            anchors = hashes[starts].view(np.int64)

            run_indices = np.flatnonzero(run_start_mask(text_indices, anchors))
            hits = np.diff(run_indices, append=len(starts))
            starts, text_indices = starts[run_indices], text_indices[run_indices]
            ends = (
                np.minimum(
                    np.append(starts[1:], offsets[-1]), window_ends[text_indices]
                )
                + length
                - 1
            )
            yield {
                **{name: batch[name][chunk].take(text_indices) for name in _TEXT_KEY},
                "start": starts - offsets[text_indices],
                "end": ends - offsets[text_indices],
                "anchor": anchors[run_indices],
                "hits": hits * batch["copies"][chunk].to_numpy()[text_indices],
            }


def _window_anchors(
    data: bytes, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's anchor."""
    num_windows = len(data) - length + 1
    positions = np.empty(num_windows, np.int64)
    anchors = np.empty(num_windows, np.uint64)
    for offset in range(0, num_windows, _CACHED_WINDOWS):
        hashes = _substring_hashes(
            data[offset : offset + _CACHED_WINDOWS + length - 1], anchor_bytes
        )
        min_idx = _sliding_argmin(hashes, length - anchor_bytes + 1)
        (
            positions[offset : offset + len(min_idx)],
            anchors[offset : offset + len(min_idx)],
        ) = (offset + min_idx, hashes[min_idx])
    return positions, anchors


def _substring_hashes(data: bytes, size: int) -> np.ndarray:
    """Hash the ``size``-byte substring at each position, using prefix doubling."""
    hashes = mix64(np.frombuffer(data, np.uint8))
    width = 1
    while width < size:
        step = min(width, size - width)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _sliding_argmin(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``size`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < size:
        step = min(width, size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & index_mask).view(np.int64)


def _extract_pieces(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[ColumnBatch]:
    """Extract the candidate spans, merging those in the same group with consecutive windows."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            texts, spans = as_bytes(batch["text"][chunk]), []
            for text_idx, parts in enumerate(batch["parts"][chunk].to_pylist()):
                for start, end, group in parts:
                    if spans and spans[-1][1:] == [start + length - 1, text_idx, group]:
                        spans[-1][1] = end
                    else:
                        spans.append([start, end, text_idx, group])
            pieces = [texts[text_idx][start:end] for start, end, text_idx, _ in spans]
            digests = (
                struct.unpack("<qq", xxhash.xxh3_128_digest(piece)) for piece in pieces
            )
            offsets, _, text_indices, groups = np.array(spans).T
            yield {
                **{
                    name: batch[name][chunk].take(text_indices)
                    for name in (*DOC_KEY, "copies")
                },
                **dict(zip(_PIECE_KEY, zip(*digests))),
                "offset": offsets + batch["origin"][chunk].to_numpy()[text_indices],
                "group": groups,
                "text": pieces,
            }


def _find_shard_repeats(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[ColumnBatch]:
    """Sort the suffixes of a partition's pieces and yield the runs of repeated windows.

    A salted group also has pieces in other shards, so each of its distinct windows is additionally
    emitted once as ``text`` for the next round, with ``copies`` set to 2 if it is known to repeat.
    """
    piece_metadata = [np.empty((0, 5), np.int64)]

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                pieces = as_bytes(batch["text"][chunk])
                sizes = np.array([len(piece) for piece in pieces])
                metadata = batch[chunk].select([*_PIECE_KEY, "copies", "salts"])
                piece_metadata.append(np.column_stack((*metadata.columns, sizes + 1)))
                symbols = np.frombuffer(b"".join(pieces), np.uint8) + np.uint16(
                    _FIRST_BYTE
                )
                yield np.insert(symbols, sizes.cumsum(), _SEPARATOR)
        yield np.array([SENTINEL], np.uint16)

    text = spill(iter_symbols())
    equals_previous, equals_next = _adjacent_suffix_matches(text, length)
    *digests, copies, salts, sizes = np.concatenate(piece_metadata).T
    offsets = lengths_to_offsets(sizes)

    def build_run_batch(
        chunk_start: int, mask: np.ndarray, next_round_copies: int
    ) -> ColumnBatch:
        run_starts, run_stops = find_true_runs(mask)
        starts = chunk_start + run_starts
        ends = chunk_start + run_stops + length - 1
        run_piece_indices = offsets.searchsorted(starts, "right") - 1
        next_round_texts = (
            np.uint8(text[a:b] - _FIRST_BYTE).tobytes() for a, b in zip(starts, ends)
        )
        return {
            **{
                name: values[run_piece_indices]
                for name, values in zip(_PIECE_KEY, digests)
            },
            "start": starts - offsets[run_piece_indices],
            "end": ends - offsets[run_piece_indices],
            "copies": np.full(len(starts), next_round_copies),
            "text": (
                list(next_round_texts) if next_round_copies else pa.nulls(len(starts))
            ),
        }

    for chunk_start in range(0, offsets[-1], CHUNK_BYTES):
        positions = np.arange(chunk_start, min(chunk_start + CHUNK_BYTES, offsets[-1]))
        piece_indices = offsets.searchsorted(positions, "right") - 1
        within_piece = positions + length < offsets[piece_indices + 1]
        repeated = (
            equals_previous[positions]
            | equals_next[positions]
            | (copies > 1)[piece_indices]
        )
        unresolved = (
            within_piece & (salts > 1)[piece_indices] & ~equals_previous[positions]
        )
        yield build_run_batch(chunk_start, within_piece & repeated, 0)
        yield build_run_batch(chunk_start, unresolved & ~repeated, 1)
        yield build_run_batch(chunk_start, unresolved & repeated, 2)


def _adjacent_suffix_matches(
    text: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flag suffixes sharing a ``length``-symbol prefix with the previous and next sorted suffix."""
    equals_previous = memmap_zeros(len(text), bool)
    equals_next = memmap_zeros(len(text), bool)
    previous_position = 0
    for positions, lcp in sort_suffixes(text, _FIRST_BYTE + 256, length):
        equals_previous[positions[lcp == length]] = True
        equals_next[np.append(previous_position, positions[:-1])[lcp == length]] = True
        previous_position = positions[-1]
    return equals_previous, equals_next
