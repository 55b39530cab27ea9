"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import os
import re
import time
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from marketlens.llm.arrays import mix64
from marketlens.llm.documents import key_columns
from marketlens.llm.near_dedup import (
    SimilarityConfig,
    cluster_near_duplicates,
    drop_near_duplicates,
)
from marketlens.llm.queries import near_duplicate_clusters, read_table
from marketlens.llm.weighted_minhash import (
    ShingleBags,
    fit_idf_model,
    build_shingle_bags,
    weighted_minhash_signatures,
    with_rare_shingles,
)
from marketlens.session import SHUFFLE_CLEANUP_KEY
from tests.helpers import collect_rows
from tests.llm.samples import collect_by_doc_id, replace_random_words, generate_text


def brute_force_clusters(texts):
    """Return each text's cluster ID, defined as the lowest index in its cluster."""
    bags = []
    for text in texts:
        words = re.findall(r"[^\W_]+", text.lower())
        bags.append(
            Counter(zip(*(words[n:] for n in range(5)))) or {tuple(words) or text: 1}
        )
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    idf = {shingle: 1 + math.log(len(texts) / n) for shingle, n in doc_freq.items()}
    weightings = idf, dict.fromkeys(idf, 1)
    totals = [
        [sum(n * weights[s] for s, n in bag.items()) for bag in bags]
        for weights in weightings
    ]
    shared_shingles = [
        {shingle for shingle in bag if doc_freq[shingle] > 1} for bag in bags
    ]
    is_mostly_frequent = [
        2 * sum(doc_freq[shingle] >= 4 for shingle in bag) > len(bag) for bag in bags
    ]

    def is_similar(a, b, weighting_index):
        weights = weightings[weighting_index]
        doc_totals = totals[weighting_index]
        overlap = sum(
            min(bags[a][s], bags[b][s]) * weights[s]
            for s in shared_shingles[a] & shared_shingles[b]
        )
        return 5 * overlap >= 4 * (doc_totals[a] + doc_totals[b] - overlap)

    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if is_similar(a, b, 0) or (
            is_mostly_frequent[a] and is_mostly_frequent[b] and is_similar(a, b, 1)
        ):
            merged_ids = cluster_ids[a], cluster_ids[b]
            cluster_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_minhash_collision_rate_estimates_weighted_jaccard(size):
    rng, errors = np.random.default_rng(size), []
    for trial in range(30):
        hashes = mix64(np.arange(size) + trial * size)
        weights_a, weights_b = rng.uniform(0.5, 20, (2, size)) ** rng.uniform(0.2, 1.5)
        bags = ShingleBags(
            np.tile(hashes, 2), np.ones(2 * size), np.array([0, size, 2 * size])
        )
        signatures = weighted_minhash_signatures(
            bags, np.append(weights_a, weights_b), 120
        )
        exact_jaccard = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        errors.append((signatures[0] == signatures[1]).mean() - exact_jaccard)
    assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 0.065


def test_idf_table_holds_exact_values_for_shingles_above_frequency_threshold(corpus):
    texts = [
        f"{generate_text(n, 40)} {generate_text(n % 3, 12)} {generate_text(n % 50, 12)}"
        for n in range(200)
    ]
    doc_freq = Counter(build_shingle_bags(texts, 5).hashes.tolist())
    threshold = doc_freq.total() / 512
    expected = {
        shingle: 1 + math.log(200 / n)
        for shingle, n in doc_freq.items()
        if n > threshold
    }
    idf_model = fit_idf_model(corpus(texts).repartition(3), 5, table_size=512)
    assert expected
    assert dict(zip(idf_model.frequent.tolist(), idf_model.idf)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("block_texts", [192, 4])
def test_variants_edit_chains_and_boilerplate_match_brute_force(corpus, block_texts):
    base = generate_text("base", 300)
    footer = generate_text("footer", 100)
    texts = [replace_random_words(base, 2 + n % 9, n) for n in range(60)] + [
        base,
        base.upper(),
        base,
    ]
    for step in range(12):
        texts.append(
            replace_random_words(
                texts[-1] if step else generate_text("chain", 300), 3, step
            )
        )
    texts += [f"{generate_text(n, n % 30 + 1)} {footer}" for n in range(60)]
    texts += [generate_text(n, 80, "bb") for n in range(60)]
    expected = brute_force_clusters(texts)
    assert 5 < max(Counter(expected).values()) < 60

    clusters_df = cluster_near_duplicates(
        corpus(texts), SimilarityConfig(table_size=1024, block_texts=block_texts)
    )
    assert collect_rows(clusters_df) == [
        (n, label, expected.count(label)) for n, label in enumerate(expected)
    ]


@pytest.mark.parametrize("table_size", [1, 256])
def test_shingles_outside_idf_table_are_weighted_by_exact_frequency(corpus, table_size):
    originals = [generate_text(n, 200) for n in range(24)]
    extended = [
        f"{text} {generate_text(f'tail {n}', 30 + n)}"
        for n, text in enumerate(originals)
    ]
    texts = originals + extended + originals[:6]
    expected = brute_force_clusters(texts)
    assert 24 < len(set(expected)) < 48

    docs_df = corpus(texts).repartition(3)
    clusters_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(table_size=table_size)
    )
    assert collect_by_doc_id(clusters_df, "cluster_id") == expected


@pytest.mark.parametrize("copies", [3, 300])
def test_detects_near_duplicates_regardless_of_cluster_size(corpus, copies):
    base = generate_text("base", 300)
    duplicates = [base] * copies + [
        replace_random_words(base, 6, n) for n in range(copies)
    ]
    singletons = [replace_random_words(base, 30, f"rewrite {n}") for n in range(10)] + [
        generate_text(n) for n in range(40)
    ]
    actual = collect_by_doc_id(
        cluster_near_duplicates(corpus(duplicates + singletons)), "cluster_id"
    )
    assert actual == [0] * len(duplicates) + list(
        range(len(duplicates), len(duplicates) + len(singletons))
    )


def test_common_footer_does_not_split_or_merge_clusters(corpus):
    footer = generate_text("footer", 50)
    texts = [f"{generate_text(n, 100)} {footer}" for n in range(80)] + [
        generate_text(0, 100)
    ]
    assert collect_by_doc_id(cluster_near_duplicates(corpus(texts)), "cluster_id") == [
        *range(80),
        0,
    ]


@pytest.mark.parametrize("shards", [7, 900])
def test_rare_shingle_counts_are_exact_and_compact_across_shards(
    session, corpus, shards
):
    texts = [
        f"{generate_text(n % 70, 300)} {generate_text(n % 3, 12)} {generate_text(-n, 9)}"
        for n in range(160)
    ]
    docs_df = corpus([*texts, generate_text("alone"), None])
    docs_df = docs_df.union(docs_df.where("doc_id < 5")).repartition(3)
    idf_model = replace(fit_idf_model(docs_df, 5, table_size=2048), pairs=shards << 20)
    keyed_df = docs_df.select(*key_columns(), "text")
    result = with_rare_shingles(
        keyed_df, session.sparkContext.broadcast(idf_model)
    ).toArrow()

    bags = build_shingle_bags([text or "" for text in result["text"].to_pylist()], 5)
    doc_freq = Counter(bags.hashes.tolist())
    expected = [
        1 + math.log(167 / doc_freq[shingle]) for shingle in bags.hashes.tolist()
    ]
    assert len(result) == 167 and len(idf_model.frequent)
    np.testing.assert_allclose(
        idf_model.idf_of(bags, result["rare"]), expected, rtol=1e-12
    )
    assert result["rare"].nbytes < len(bags.hashes)


def test_clustering_cleans_up_shuffle_files_and_restores_session_config(
    session, corpus
):
    disk_manager = (
        session.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [local_dir.getPath() for local_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        listings = (
            names for local_dir in local_dirs for _, _, names in os.walk(local_dir)
        )
        return {
            name for names in listings for name in names if name.startswith("shuffle_")
        }

    docs_df = corpus(
        [replace_random_words(generate_text(n % 5, 300), 1, n) for n in range(10)]
    )
    files_before = list_shuffle_files()
    setting_before = session.conf.get(SHUFFLE_CLEANUP_KEY)
    clusters_df = cluster_near_duplicates(docs_df)
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == setting_before
    assert collect_by_doc_id(clusters_df, "cluster_id") == [0, 1, 2, 3, 4] * 2


def test_handles_short_wordless_and_very_long_texts(corpus):
    long_text = generate_text("long", 120_000)
    texts = [None, "", "?!", "?!", "...", "Two words", "two  WORDS.", "two others"]
    texts += [
        long_text,
        replace_random_words(long_text, 50, 1),
        long_text[: len(long_text) // 2] + generate_text("other half", 60_000),
    ]
    actual = collect_by_doc_id(cluster_near_duplicates(corpus(texts)), "cluster_id")
    assert actual == [0, 0, 2, 2, 4, 5, 5, 7, 8, 8, 10]


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_column_name_collisions(table):
    a, b, c = (generate_text(seed) for seed in "abc")
    schema = "doc_id long, text string, place int, node int"
    edge_cases = [
        (5, a, 2),
        (5, a, 1),
        (5, a, 1),
        (None, a, 0),
        (None, b, 3),
        (None, b, 3),
        (5, c, 4),
    ]
    deduped_df = drop_near_duplicates(table(schema, [(*row, 0) for row in edge_cases]))
    assert sorted(deduped_df.collect(), key=lambda row: row.place) == [
        (5, a, 1, 0),
        (None, b, 3, 0),
        (5, c, 4, 0),
    ]
    assert drop_near_duplicates(table(schema, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    texts = collect_by_doc_id(read_table(spark, sample_dir), "text")
    assert collect_by_doc_id(
        near_duplicate_clusters(spark, sample_dir), "cluster_id"
    ) == brute_force_clusters(texts)
