"""Build the suffix array and longest common prefix (LCP) array of a shard in external memory.

Implements eSAIS (Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external
memory", 2013). A suffix is *S-type* if it sorts before the suffix at the next position and
*L-type* if it sorts after it. An *LMS* (leftmost S-type) suffix is an S-type suffix that follows
an L-type one.

1. The LMS substrings, which run from one LMS position to the next, are sorted and named by rank.
   The names form a reduced text of at most half the length, which is sorted recursively to get
   the order and LCP values of the LMS suffixes.
2. The LMS suffixes seed a priority queue. Each popped suffix pushes the suffix that starts one
   symbol earlier, if that one is L-type, which induces the L-type suffixes in sorted order.
3. The L-type suffixes seed a second queue, which induces the S-type suffixes in descending order.

Each suffix is represented by a tuple that holds its LCP with its neighbour and its preceding
symbols. Memory use depends only on the block size: queues and sorted runs are streamed to and from
disk, and each level's text is a memory-mapped file, read once per LMS suffix and whenever a tuple
runs out of cached symbols.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from marketlens.llm.arrays import run_start_mask
from marketlens.llm.spill import (
    SpillQueue,
    reverse_rows,
    external_sort,
    spill,
    memmap_zeros,
)

BLOCK_ROWS = 1 << 13
_MIN_LOOKAHEAD = 1 << 10

# Terminates the text. It occurs nowhere else and is smaller than every other symbol.
SENTINEL = 1

# Column indices of a suffix tuple. PRIORITY is twice the first symbol, negated in the descending
# pass, plus one for a seed. COMMON is the LCP, REPEATS is the run length of the first symbol, and
# the cached preceding symbols start at BEFORE.
PRIORITY, POSITION, COMMON, REPEATS, BEFORE = range(5)
_CARRIED_SYMBOLS = 4
# Placeholders for a cached symbol: not read yet, or the tuple that reaches it is already queued.
_UNREAD, _QUEUED = 0, -1
_UP, _DOWN = 1, -1

# Longer LMS substrings are split into segments of this many symbols before naming.
_STRETCH = 5


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, block_rows: int = BLOCK_ROWS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return an iterator over blocks of suffix positions and LCPs, in descending suffix order.

    Each LCP is relative to the previous suffix in the output and is capped at ``max_lcp``. ``text``
    must have fewer than 2**31 symbols, all below ``alphabet_size``, and end with ``SENTINEL``.
    """
    if len(text) >= 2**31:
        raise ValueError("a shard must have fewer than 2**31 symbols")
    if len(text) == 1:
        return iter([(np.zeros(1, np.int32), np.zeros(1, np.int32))])
    return _RecursionLevel(text, alphabet_size, max_lcp, block_rows).suffixes()


@dataclass(frozen=True)
class _RecursionLevel:
    """The text and sort parameters for one level of the recursion."""

    text: np.ndarray
    alphabet: int
    longest: int
    block_rows: int

    def suffixes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ascending_pass = _InductionPass(self, _UP, self._sorted_valleys())
        l_type_blocks = (
            rows.compress(rows[:, PRIORITY] & 1 == 0, axis=0) for rows in ascending_pass
        )
        for rows in _InductionPass(self, _DOWN, l_type_blocks):
            yield rows[:, POSITION], rows[:, COMMON]

    def symbols_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the preceding symbols to cache, nearest first, wrapping around to ``SENTINEL``."""
        return self.text.take(
            positions - np.arange(1, _CARRIED_SYMBOLS + 1)[:, None], mode="wrap"
        ).T

    def match_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int, step: int = 1
    ) -> np.ndarray:
        """Count consecutive matching symbols from each pair of positions, up to ``max_length``."""
        lengths = np.full(len(left), max_length)
        active, compared = np.arange(len(left)), 0
        while len(active) and compared < max_length:
            offsets = (
                step
                * np.arange(
                    compared, min(compared + min(2 * compared + 2, 128), max_length)
                )[:, None]
            )
            left_symbols = self.text.take(left[active] + offsets, mode="wrap")
            mismatches = left_symbols != self.text.take(
                right[active] + offsets, mode="wrap"
            )
            matched = np.where(
                mismatches, np.arange(len(offsets))[:, None], len(offsets)
            ).min(axis=0)
            lengths[active] = compared + matched
            active = active[matched == len(offsets)]
            compared = compared + len(offsets)
        return lengths

    def _sorted_valleys(self) -> Iterator[np.ndarray]:
        """Yield LMS suffix tuples in descending order, converting LCPs from names to symbols."""
        starts, is_lms, reduced_suffixes = self._sort_stretch_suffixes()
        prev_index, carried_lcp = 0, 0
        for indices, name_lcp in reduced_suffixes:
            positions = starts[indices]
            tail_starts = starts[indices + name_lcp]
            lcp = tail_starts - positions
            uncapped = np.flatnonzero(lcp < self.longest)
            prev_tail_starts = starts[
                (np.append(prev_index, indices[:-1]) + name_lcp)[uncapped]
            ]
            lcp[uncapped] += self.match_lengths(
                tail_starts[uncapped], prev_tail_starts, self.longest
            )

            # Drop segments that do not start at an LMS position, carrying their minimum LCP forward.
            lms_indices = np.flatnonzero(is_lms[indices])
            lcp[0] = min(lcp[0], carried_lcp)
            lcp = np.minimum.reduceat(
                np.append(lcp, self.longest), np.append(0, lms_indices + 1)
            )
            prev_index = indices[-1]
            carried_lcp = lcp[-1]
            positions = positions[lms_indices]

            rows = np.empty((len(lms_indices), BEFORE + _CARRIED_SYMBOLS), np.int32)
            rows[:, PRIORITY] = 2 * _DOWN * self.text[positions].astype(np.int32)
            rows[:, POSITION] = positions
            rows[:, COMMON] = np.minimum(lcp[:-1], self.longest)
            rows[:, REPEATS] = 1 + self.match_lengths(
                positions, positions + 1, self.longest
            )
            rows[:, BEFORE:] = self.symbols_before(positions)
            yield rows

    def _sort_stretch_suffixes(
        self,
    ) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Return the segments' starts and LMS flags, and the sorted suffixes of the reduced text."""
        segments = spill(external_sort(self._named_stretches(), self.block_rows))
        starts, names, is_lms = (spill(self._blocks(column)) for column in segments.T)
        alphabet_size = int(names.max()) + 1
        if alphabet_size - SENTINEL < len(names):
            return (
                starts,
                is_lms,
                replace(self, text=names, alphabet=alphabet_size).suffixes(),
            )
        name_blocks = zip(range(0, len(names), self.block_rows), self._blocks(names))
        pairs = (
            np.column_stack((-block, offset + np.arange(len(block))))
            for offset, block in name_blocks
        )
        sorted_indices = (rows[:, 1] for rows in external_sort(pairs, self.block_rows))
        return (
            starts,
            is_lms,
            ((indices, np.zeros_like(indices)) for indices in sorted_indices),
        )

    def _named_stretches(self) -> Iterator[np.ndarray]:
        """Yield (start, name, LMS flag) rows, where a segment's name is its dense rank."""
        symbol_bits = (2 * self.alphabet).bit_length()
        key_offsets = range(_STRETCH + 1)
        key_words = [
            key_offsets[i : i + 63 // symbol_bits]
            for i in key_offsets[:: 63 // symbol_bits]
        ]

        # A segment's key can span several words, so sort by each in turn, least significant first.
        blocks = self._stretches(key_words[::-1], symbol_bits)
        for _ in key_words:
            blocks = (
                np.roll(rows, -1, axis=1)
                for rows in external_sort(blocks, self.block_rows)
            )

        last_name, last_key = SENTINEL - 1, None
        for rows in blocks:
            is_new_key = run_start_mask(*rows.T[2:])
            is_new_key[0] = last_key != rows[0, 2:].tolist()
            names = last_name + is_new_key.cumsum()
            last_name = names[-1]
            last_key = rows[-1, 2:].tolist()
            yield np.column_stack((rows[:, 0], names, rows[:, 1])).astype(np.int32)

    def _stretches(
        self, key_words: list[range], symbol_bits: int
    ) -> Iterator[np.ndarray]:
        """Yield a row of packed key words, start and LMS flag for each segment, in text order.

        The key packs the symbols and their S/L types, up to and including the next segment's start.
        """
        is_s_type = spill(self._slopes_backwards())[::-1]
        last_lms, chunk_size = 0, 4 * self.block_rows
        for offset in range(0, len(self.text), chunk_size):
            types = is_s_type[offset : offset + chunk_size + _STRETCH]
            typed_symbols = (
                2 * self.text[offset : offset + len(types)].astype(np.int64) + types
            )
            is_lms = types & ~np.append(is_s_type[offset - 1], types[:-1])
            indices = np.arange(min(chunk_size, len(types)))
            latest_lms = np.maximum.accumulate(
                np.where(is_lms[:chunk_size], indices, last_lms - offset)
            )
            last_lms = offset + latest_lms[-1]
            starts = np.flatnonzero((indices - latest_lms) % _STRETCH == 0)

            symbols, in_segment = [typed_symbols[starts]], np.ones(len(starts), bool)
            for key_offset in range(1, _STRETCH + 1):
                symbols.append(
                    typed_symbols.take(starts + key_offset, mode="clip") * in_segment
                )
                in_segment &= ~is_lms.take(starts + key_offset, mode="clip")
            keys = [
                sum(symbols[i] << symbol_bits * (word[-1] - i) for i in word)
                for word in key_words
            ]
            yield np.column_stack((*keys, offset + starts, is_lms[starts]))

    def _slopes_backwards(self) -> Iterator[np.ndarray]:
        """Yield blocks of S-type flags, from the last suffix to the first."""
        next_symbol, next_is_s_type = self.alphabet, True
        for symbols in self._blocks(self.text[::-1]):
            diffs = np.append(
                1 if next_is_s_type else -1,
                np.append(next_symbol, symbols[:-1]) - symbols,
            )
            last_nonzero = np.maximum.accumulate(
                np.where(diffs != 0, np.arange(len(diffs)), 0)
            )
            is_s_type = diffs[last_nonzero[1:]] > 0
            next_symbol = int(symbols[-1])
            next_is_s_type = is_s_type[-1]
            yield is_s_type

    def _blocks(self, values: np.ndarray) -> Iterator[np.ndarray]:
        return (
            values[i : i + self.block_rows]
            for i in range(0, len(values), self.block_rows)
        )


class _InductionPass:
    """One induced sorting pass over a priority queue. Yields seeds and induced suffixes in order.

    Seeds must be supplied in reverse order, as the opposite pass would produce them.
    """

    def __init__(
        self, level: _RecursionLevel, direction: int, seeds: Iterable[np.ndarray]
    ) -> None:
        self._level = level
        self._direction = direction
        self._queue = SpillQueue(level.block_rows, reverse_rows(self._turned(seeds)))
        # The logical clock counts popped tuples. The arrays record when each symbol was last
        # induced and when each LCP value was last seen.
        self._clock = 0
        self._induced_at = memmap_zeros(level.alphabet, np.int32)
        self._seen_at = np.full(level.longest + 1, -1)

    def __iter__(self) -> Iterator[np.ndarray]:
        prev_row = np.zeros((1, BEFORE + _CARRIED_SYMBOLS), np.int32)
        # An iteration rarely pops many more tuples than the previous one, so limit the lookahead.
        lookahead = _MIN_LOOKAHEAD
        while len(head := self._queue.peek()[:lookahead]):
            priorities = head[:, PRIORITY]
            induced_priorities = 2 * self._direction * head[:, BEFORE]
            can_induce = induced_priorities >= priorities

            # Pop in one batch all tuples that sort no later than anything the batch induces.
            min_induced = np.minimum.accumulate(
                np.where(can_induce, induced_priorities, priorities[-1])
            )
            rows = self._queue.pop(np.count_nonzero(priorities <= min_induced))
            self._join_buckets(prev_row, rows)
            prev_row = rows[-1:]
            lookahead = max(2 * len(rows), 3 * lookahead // 4, _MIN_LOOKAHEAD)

            parents = np.flatnonzero(can_induce[: len(rows)])
            if len(parents):
                children = self._children(
                    rows, parents[induced_priorities[parents].argsort(kind="stable")]
                )
                if len(children) and len(rows) < len(head):
                    children = self._with_runs_unrolled(children, rows[-1, PRIORITY])
                self._queue.push(children)
            np.maximum.at(
                self._seen_at, rows[:, COMMON], self._clock + np.arange(len(rows))
            )
            self._clock += len(rows)
            yield rows

    @staticmethod
    def _turned(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Convert tuples to seeds to be read in reverse, giving each the LCP of the next tuple."""
        pending_row = np.empty((0, BEFORE + _CARRIED_SYMBOLS), np.int32)
        for block in blocks:
            rows = np.concatenate((pending_row, block))
            rows[len(pending_row) :, PRIORITY] = 1 - block[:, PRIORITY]
            rows[:-1, COMMON] = rows[1:, COMMON]
            pending_row = rows[-1:]
            yield rows[:-1]
        yield pending_row

    def _join_buckets(self, prev_row: np.ndarray, rows: np.ndarray) -> None:
        """Set the LCP at bucket boundaries, where a tuple's priority differs from the previous one.

        The common prefix of an L-type and an S-type suffix can only be a run of their first symbol.
        """
        priorities = np.concatenate((prev_row[:, PRIORITY], rows[:, PRIORITY]))
        run_lengths = np.concatenate((prev_row[:, REPEATS], rows[:, REPEATS]))
        bucket_starts = np.flatnonzero(priorities[1:] != priorities[:-1])
        same_symbol = (
            priorities[bucket_starts] >> 1 == priorities[bucket_starts + 1] >> 1
        )
        lcp = np.minimum(run_lengths[bucket_starts], run_lengths[bucket_starts + 1])
        rows[bucket_starts, COMMON] = same_symbol * np.minimum(lcp, self._level.longest)

    def _children(self, rows: np.ndarray, parents: np.ndarray) -> np.ndarray:
        """Induce the tuples that start one symbol before ``parents``.

        ``parents`` must be sorted by that symbol. The LCP of adjacent children in a bucket is one
        plus the LCP of their parents, which is the minimum LCP popped from one parent to the other.
        """
        children = rows.take(parents, axis=0)
        symbols = children[:, BEFORE].copy()
        lcp = np.append(rows[:, COMMON], np.int32(0))
        parent_lcp = np.empty(len(parents), np.int32)
        parent_lcp[1:] = np.minimum.reduceat(lcp, parents + 1)[:-1]

        bucket_starts = np.flatnonzero(run_start_mask(symbols))
        last_induced_at = self._induced_at[symbols[bucket_starts]]
        min_prior_lcp = np.maximum.accumulate(self._seen_at).searchsorted(
            last_induced_at, "right"
        )
        parent_lcp[bucket_starts] = np.minimum(
            min_prior_lcp, np.minimum.accumulate(lcp)[parents[bucket_starts]]
        )
        self._induced_at[symbols[bucket_starts - 1]] = (
            self._clock + parents[bucket_starts - 1]
        )

        signed_symbols = self._direction * symbols
        children[:, REPEATS] = 1 + children[:, REPEATS] * (
            children[:, PRIORITY] >> 1 == signed_symbols
        )
        children[:, PRIORITY] = 2 * signed_symbols
        children[:, POSITION] = (children[:, POSITION] - 1) % len(self._level.text)
        children[:, COMMON] = np.minimum(parent_lcp + 1, self._level.longest)
        for column in range(BEFORE, BEFORE + _CARRIED_SYMBOLS - 1):
            children[:, column] = children[:, column + 1]
        children[:, -1] = _UNREAD
        if len(unread := np.flatnonzero(children[:, BEFORE] == _UNREAD)):
            children[unread, BEFORE:] = self._level.symbols_before(
                children[unread, POSITION]
            )
        not_queued = children[:, BEFORE] != _QUEUED
        return children if not_queued.all() else children.compress(not_queued, axis=0)

    def _with_runs_unrolled(self, children: np.ndarray, priority: int) -> np.ndarray:
        """Unroll long runs of one symbol in a single step to avoid one queue iteration per symbol.

        The children with ``priority`` must be the only remaining tuples with that priority.
        """
        level = self._level
        if children[0, PRIORITY] != priority or children[0, REPEATS] < 3:
            return children
        count = children[:, PRIORITY].searchsorted(priority, "right")
        positions = children[:count, POSITION]
        run_lengths = level.match_lengths(
            positions, positions - 1, level.block_rows // count, step=-1
        )
        steps, child_indices = np.nonzero(
            np.arange(run_lengths.max() + 1)[:, None] <= run_lengths
        )

        rows = children[child_indices]
        positions = positions[child_indices] - steps
        rows[:, POSITION] = positions
        rows[:, REPEATS] += steps
        known_lcp = np.minimum(rows[count - 1 : -1, REPEATS], rows[count:, REPEATS])
        position_pairs = (
            positions[count - 1 : -1] + known_lcp,
            positions[count:] + known_lcp,
        )
        lcp = known_lcp + level.match_lengths(*position_pairs, level.longest)
        rows[count:, COMMON] = np.minimum(lcp, level.longest)
        rows[:, BEFORE:] = level.symbols_before(positions)
        rows[steps < run_lengths[child_indices], BEFORE + 1] = _QUEUED
        return np.concatenate((rows, children[count:]))
