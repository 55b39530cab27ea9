"""Test exact top-k inner product search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm.queries import nearest_vectors
from marketlens.llm.search import iter_candidate_pairs, top_inner_products
from tests.helpers import collect_rows
from tests.llm.samples import assert_matches_reference_sql

WHOLE = "vec_id long, embedding array<long>"
REAL = "vec_id long, embedding array<double>"


def generate_skewed_vectors(count):
    """Generate vectors with widely varying norms and directions, a third of them identical."""
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(count, 12)) * rng.lognormal(size=(count, 1)) * np.arange(1, 13)
    )
    vectors[::3] = vectors[1]
    vectors[10] = 0
    return vectors.astype(np.int64)


@pytest.mark.parametrize("block_components", [1 << 20, 500])
def test_ranks_match_brute_force(table, block_components):
    vectors = generate_skewed_vectors(600)
    expected = []
    for query_id in range(0, 600, 5):
        scores = vectors @ vectors[query_id]
        top_ids = sorted(
            set(range(600)) - {query_id},
            key=lambda vec_id, scores=scores: (-scores[vec_id], vec_id),
        )[:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    vectors_df = table(WHOLE, enumerate(vectors.tolist()))
    result_df = top_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 4, block_components, True
    )
    assert collect_rows(result_df) == expected


def test_bounds_prune_most_pairs_without_false_negatives():
    vectors = generate_skewed_vectors(2000)
    queries = vectors[11:200]
    products = queries @ vectors.T
    thresholds = np.sort(products)[:, -5].astype(float)
    candidate_mask = np.zeros(products.shape, bool)
    for pairs in iter_candidate_pairs(queries, vectors, thresholds):
        candidate_mask[pairs] = True
    assert (
        candidate_mask[products >= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.05
    )


def test_handles_edge_case_vectors_and_column_name_collisions(table):
    invalid_rows = [
        (None, [9.0]),
        (1, None),
        (2, [None]),
        (3, [float("nan")]),
        (4, [float("-inf")]),
    ]
    valid_rows = [(5, [0.5]), (5, [0.5]), (6, []), (7, [-1.0, 0.25, 8.0])]
    candidates_df = table(
        f"{REAL}, score int", [(*row, 0) for row in invalid_rows + valid_rows]
    )
    queries_df = table(REAL, [*invalid_rows, (5, [1.0, 2.0]), (5, [1.0, 2.0])])
    expected = [(5, 1, 5, 0.5), (5, 2, 5, 0.5), (5, 3, 6, 0.0), (5, 4, 7, -0.5)]
    assert (
        collect_rows(
            top_inner_products(queries_df, candidates_df, 9, block_components=2)
        )
        == expected
    )
    assert top_inner_products(queries_df, table(REAL, []), 1).collect() == []
    assert top_inner_products(table(REAL, []), candidates_df, 1).collect() == []


def test_raises_on_score_overflow():
    large_vectors = np.array([[2**32]])
    with pytest.raises(OverflowError):
        next(iter_candidate_pairs(large_vectors, large_vectors, np.zeros(1)))


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    result_df = nearest_vectors(spark, sample_dir)
    assert_matches_reference_sql(result_df, "nearest_vectors", sample_dir, "embeddings")
