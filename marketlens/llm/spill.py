"""Disk-backed arrays, a stack and a priority queue for tasks whose data exceeds memory.

Spill files are anonymous temporary files in Spark's local directories, so they are removed whether
the task succeeds or fails. No other task depends on them, so a failed task can simply be retried.
"""

from __future__ import annotations

import os
import random
import tempfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# Number of sorted runs merged at once, and number of keys sampled from each run per merge step.
FAN_IN = 16
_PROBES = 64


def spill(blocks: Iterable[np.ndarray]) -> np.ndarray:
    """Write blocks of equal dtype and width to disk and memory-map them as one read-only array."""
    num_rows, block = 0, np.empty(0)
    with _open_spill_file() as file:
        for block in blocks:
            file.write(np.ascontiguousarray(block).data)
            num_rows += len(block)
        file.flush()
        if not num_rows:
            return block
        return np.asarray(
            np.memmap(file, block.dtype, "r", shape=(num_rows, *block.shape[1:]))
        )


def reverse_rows(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield all rows in reverse order, using an on-disk stack that is truncated as it is read."""
    with _open_spill_file() as file:
        layouts = []
        for block in filter(len, blocks):
            layouts.append((file.tell(), block.dtype, block.shape))
            file.write(np.ascontiguousarray(block).data)
        for offset, dtype, shape in reversed(layouts):
            file.seek(offset)
            block = np.frombuffer(file.read(), dtype).reshape(shape)
            file.truncate(offset)
            yield block.take(np.arange(len(block))[::-1], axis=0)


def memmap_zeros(length: int, dtype: DTypeLike) -> np.ndarray:
    """Return a writable, zero-filled, memory-mapped array that the OS can page out."""
    with _open_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class SpillQueue:
    """A min-priority queue of integer rows, keyed by the first column, with FIFO tie-breaking.

    Rows are pushed and popped in blocks. This is a sequence heap (Sanders, "Fast priority queues
    for cached memory", 2000): a small sorted front buffer holds the lowest rows, and the rest are
    stored in tiers of sorted runs. Only the first tier is in memory, bounded by a small multiple of
    ``FAN_IN * block_rows`` rows; a full tier is merged into one run on disk. ``presorted`` provides
    an initial sorted run.
    """

    def __init__(self, block_rows: int, presorted: Iterable[np.ndarray] = ()) -> None:
        self._block_rows = block_rows
        self._front = np.empty((0, 1), np.int64)
        self._arrivals: list[np.ndarray] = []
        self._tiers: list[list[np.ndarray]] = [[]]
        self._presorted = iter(presorted)
        self._ahead: list[np.ndarray] = []

    def push(self, rows: np.ndarray) -> None:
        """Add a block of rows, which must already be sorted by key."""
        if len(self._front) and (
            split_idx := rows[:, 0].searchsorted(self._front[-1, 0])
        ):
            self._front = merge_blocks([self._front, rows[:split_idx]])
            rows = rows[split_idx:]
        if len(rows):
            self._arrivals.append(rows)
        if sum(map(len, self._arrivals)) >= self._block_rows:
            self._store_arrivals()

    def peek(self) -> np.ndarray:
        """Return a sorted block of the lowest rows, which is empty only if the queue is empty."""
        if not len(self._front):
            self._store_arrivals()
            self._read_ahead()
            if any(tiers := [self._ahead, *self._tiers[::-1]]):
                self._front = self._take_lowest(tiers)
        return self._front

    def pop(self, count: int) -> np.ndarray:
        """Remove and return the first ``count`` rows of the block returned by :meth:`peek`."""
        rows, self._front = self._front[:count], self._front[count:]
        return rows

    def _read_ahead(self) -> None:
        """Prefetch more presorted rows than one merge step can scan, or all that remain."""
        num_buffered = len(self._ahead)
        while sum(map(len, self._ahead)) <= 2 * self._block_rows:
            if (block := next(self._presorted, None)) is None:
                break
            self._ahead.append(block)
        if len(self._ahead) > num_buffered:
            self._ahead = [np.concatenate(self._ahead)]

    def _store_arrivals(self) -> None:
        if self._arrivals:
            self._tiers[0].append(merge_blocks(self._arrivals))
            self._arrivals = []
        for level, tier in enumerate(self._tiers):
            if len(tier) >= FAN_IN:
                if tier is self._tiers[-1]:
                    self._tiers.append([])
                self._tiers[level + 1].append(spill(self._drain(tier)))

    def _drain(self, tier: list[np.ndarray]) -> Iterator[np.ndarray]:
        while tier:
            yield self._take_lowest([tier])

    def _take_lowest(self, tiers: list[list[np.ndarray]]) -> np.ndarray:
        """Remove and return about one block of the lowest rows. Runs must be oldest first."""
        runs = [run for tier in tiers for run in tier]
        stride = max(self._block_rows // _PROBES, 1)
        samples = [run[: self._block_rows : stride, 0] for run in runs]
        lowest_samples = np.concatenate(samples).argsort(kind="stable")[
            : self._block_rows // stride
        ]
        sample_run_ids = np.repeat(
            np.arange(len(runs)), [len(keys) for keys in samples]
        )[lowest_samples]

        # The last selected sample is the pivot that ends the block. Older rows with the same key
        # are included to keep the merge stable.
        pivot_run_id = sample_run_ids[-1]
        pivot_count = (
            np.count_nonzero(sample_run_ids == pivot_run_id) - 1
        ) * stride + 1
        pivot_key = runs[pivot_run_id][pivot_count - 1, 0]
        head_keys = enumerate(run[: self._block_rows + stride, 0] for run in runs)
        counts = [
            keys.searchsorted(pivot_key, "right" if run_id < pivot_run_id else "left")
            for run_id, keys in head_keys
        ]
        counts[pivot_run_id] = pivot_count
        if len(lowest_samples) < self._block_rows // stride:
            counts = [len(run) for run in runs]

        remainders = (run[count:] for run, count in zip(runs, counts))
        for tier in tiers:
            tier[:] = [
                remainder for _, remainder in zip(tier, remainders) if len(remainder)
            ]
        return merge_blocks([run[:count] for run, count in zip(runs, counts)])


def external_sort(
    blocks: Iterable[np.ndarray], block_rows: int
) -> Iterator[np.ndarray]:
    """Stable-sort rows by their first column, spilling to disk as needed."""
    queue = SpillQueue(block_rows)
    for block in blocks:
        queue.push(merge_blocks([block]))
    while count := len(queue.peek()):
        yield queue.pop(count)


def merge_blocks(blocks: list[np.ndarray]) -> np.ndarray:
    """Concatenate blocks into a new array, stable-sorted by the first column."""
    rows = np.concatenate(blocks)
    return rows.take(rows[:, 0].argsort(kind="stable"), axis=0)


def _open_spill_file() -> BinaryIO:
    local_dirs = [
        path for path in os.environ.get("SPARK_LOCAL_DIRS", "").split(",") if path
    ]
    return tempfile.TemporaryFile(dir=random.choice(local_dirs) if local_dirs else None)
