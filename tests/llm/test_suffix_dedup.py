"""Test byte-level substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from marketlens.llm.queries import read_table, repeated_byte_removal
from marketlens.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import collect_rows
from tests.llm.samples import collect_by_doc_id, replace_random_words, generate_text


def brute_force_suffix_dedup(texts, length):
    """Yield the retained bytes and removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[start : start + length] for t in texts for start in range(len(t) - length + 1)
    )
    for text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield kept_bytes, [match.span() for match in re.finditer(b"\1+", removed_mask)]


def assert_matches_brute_force(corpus, texts, length, **dedup_options):
    actual = sorted(
        remove_repeated_bytes(corpus(texts), length, **dedup_options).collect()
    )
    expected = list(brute_force_suffix_dedup(texts, length))
    assert [(row.kept_bytes or b"", row.removed_spans) for row in actual] == expected
    assert any(spans for _, spans in expected) and any(
        kept_bytes for kept_bytes, _ in expected
    )


def test_removes_duplicates_shared_passages_and_periodic_texts(corpus):
    passage = generate_text("passage", 90, "bb")
    base_text = generate_text("base", 900)
    texts = [
        None,
        "",
        "short",
        base_text,
        base_text,
        replace_random_words(base_text, 6, 1),
        generate_text("clean", 400),
    ]
    texts += [
        f"{generate_text(n, 30)} {passage} {generate_text(-n - 1, 30)}"
        for n in range(40)
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "é" * 3000,
        "word " * 700 + "end",
        f"{generate_text('x')}|" * 2,
    ]
    texts += [f"<{generate_text('edge')[:n]}>" for n in (398, 399)] + [
        f"[{generate_text('edge')[:400]}]"
    ] * 2
    assert_matches_brute_force(corpus, texts, 400, shard_bytes=10_000)


def test_matches_do_not_cross_document_boundaries(corpus):
    full_text = generate_text("whole", 100)[:600]
    assert_matches_brute_force(
        corpus, [full_text[:300], full_text[300:], full_text, "z" * 500], 400
    )


def test_skewed_anchor_is_repartitioned_without_losing_matches(corpus):
    rng = random.Random(1)
    passage = generate_text("hot", 30)[:90]
    noise = ["".join(rng.choices("ab", k=40)) for _ in range(400)]
    texts = [left + passage + right for left, right in zip(noise[::2], noise[1::2])]
    assert_matches_brute_force(corpus, texts, 100, shard_bytes=5000, group_pieces=4)


@pytest.mark.parametrize("length", [1, 9])
def test_short_windows(corpus, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(60)]
    assert_matches_brute_force(corpus, [*texts, "z"], length)


def test_long_text_is_processed_without_truncation(corpus):
    long_text = generate_text("long", 150_000)
    suffix = generate_text("tail", 100)
    deduped_df = remove_repeated_bytes(
        corpus([f"{long_text}#{suffix}", suffix, "ab" * 200_000])
    )
    assert collect_by_doc_id(deduped_df, "kept_bytes") == [
        f"{long_text}#".encode(),
        b"",
        b"",
    ]


def test_handles_edge_case_rows_and_column_name_collisions(table):
    schema = (
        "doc_id long, text string, start int, kept_bytes int, `a.b` int, document int"
    )
    edge_case_rows = [
        (1, "twice over"),
        (1, "twice over"),
        (1, "same id"),
        (None, "nameless"),
        (2, None),
    ]
    deduped_df = remove_repeated_bytes(
        table(schema, [(*row, 7, 8, 9, 6) for row in edge_case_rows]), 5
    )
    assert collect_rows(deduped_df, "doc_id kept_bytes start `a.b` document") == [
        (doc_id, kept_bytes, 7, 9, 6)
        for doc_id, kept_bytes in [
            (1, b""),
            (1, b""),
            (1, b"same id"),
            (2, None),
            (None, b"nameless"),
        ]
    ]
    assert remove_repeated_bytes(table(schema, [])).collect() == []


def test_dedup_query_hashes_retained_bytes(spark, sample_dir):
    docs = sorted(read_table(spark, sample_dir).select("doc_id", "text").collect())
    expected = []
    for (doc_id, text), (kept_bytes, spans) in zip(
        docs, brute_force_suffix_dedup([t for _, t in docs], 400)
    ):
        n_bytes = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert collect_rows(repeated_byte_removal(spark, sample_dir)) == expected
