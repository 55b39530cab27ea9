"""Tests for the disk-backed priority queue and suffix sort, checked against a naive sort."""

from __future__ import annotations

import os
import random
import tracemalloc
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import spill
from marketlens.llm.induced_sort import SENTINEL, sort_suffixes
from tests.llm.samples import generate_text

MOTIFS = st.lists(st.sampled_from([2, 3, 4, 5, 200]), min_size=1, max_size=12)
REPETITIVE_SEQUENCES = st.lists(
    st.tuples(MOTIFS | MOTIFS.map(sorted), st.integers(1, 12)), max_size=5
).map(lambda parts: [symbol for motif, repeats in parts for symbol in motif * repeats])


@pytest.mark.parametrize("block_rows", [1, 5, 200])
def test_queue_order_is_stable_across_spills(block_rows):
    rng = random.Random(block_rows)
    queue = spill.SpillQueue(block_rows)
    expected = []
    with mock.patch.object(spill, "spill", wraps=spill.spill) as spill_spy:
        for step in range(150):
            rows = sorted(
                [rng.randrange(step, step + 40), 1000 * step + n] for n in range(90)
            )
            queue.push(np.array(rows))
            expected = sorted(expected + rows)
            count = rng.randint(0, min(len(queue.peek()), 30))
            assert queue.pop(count).tolist() == expected[:count]
            del expected[:count]
    assert spill_spy.called
    while count := len(queue.peek()):
        assert queue.pop(count).tolist() == expected[:count]
        del expected[:count]
    assert not expected


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    REPETITIVE_SEQUENCES,
    st.booleans(),
    st.sampled_from([1, 4, 400]),
    st.sampled_from([2, 7, 64, 8192]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    symbols, is_doubled, max_lcp, block_rows
):
    text = symbols * (1 + is_doubled) + [SENTINEL]
    blocks = list(sort_suffixes(np.array(text, np.uint16), 201, max_lcp, block_rows))
    positions, lcp = (np.concatenate(column).tolist() for column in zip(*blocks))
    assert positions == sorted(
        range(len(text)), key=lambda pos: text[pos:], reverse=True
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(positions)
    ]
    assert lcp == [0] + [min(length, max_lcp) for length in expected_lcp]


def test_peak_memory_does_not_scale_with_shard_size():
    def measure_peak_bytes(num_words):
        symbols = np.frombuffer(
            generate_text(0, num_words).encode() + bytes([SENTINEL]), np.uint8
        )
        text = spill.spill([symbols])
        tracemalloc.start()
        count = sum(
            len(positions) for positions, _ in sort_suffixes(text, 256, 400, 512)
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert count == len(text)
        return peak

    assert measure_peak_bytes(60_000) < 1.5 * measure_peak_bytes(10_000) < 4 << 20
