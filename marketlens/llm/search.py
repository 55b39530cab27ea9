"""Exact top-k maximum inner product search with upper-bound pruning.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is searched
independently, so neither side has to fit in one task and copies of a vector are spread evenly.
The search within blocks follows FEXIPRO (Li, Chan, Yiu and Mamoulis, 2017):

- Candidates are scanned by descending norm. A query terminates early once the product of the
  norms falls below its k-th best score.
- Both sides are rotated onto the candidates' singular vectors, which concentrates most of each
  inner product in the leading components. Their partial sum, plus the Cauchy-Schwarz bound on the
  rest, prunes most pairs. Only the remaining pairs are scored, using the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from marketlens.llm.arrays import concat_ranges
from marketlens.llm.tasks import prepare_session

# Fraction of the candidates' total squared norm captured by the leading components.
_LEADING_ENERGY = 0.85

# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-9

_PAIRS_PER_STEP = 1 << 18
_SLICE_COMPONENTS = 1 << 20


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = 1 << 20,
    skip_own_id: bool = False,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` of each query's top ``k``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
    Scores are exact longs if both embeddings are integral, otherwise doubles. Ties are broken by
    ascending ``vec_id``. ``skip_own_id`` excludes candidates with the same id as the query.
    ``block_components`` is the approximate number of vector components per block and does not
    affect the result.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter and
    empty vectors are zero-padded. Queries are deduplicated, but candidates are not. Distinct
    queries with the same id share one ranking. If either input is empty, so is the result. Raises
    an error if a score could overflow.
    """
    if k < 1:
        raise ValueError("k must be positive")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    value_type = "long" if is_integral else "double"
    queries, candidates = _filter_valid_vectors(
        queries, value_type
    ).distinct(), _filter_valid_vectors(candidates, value_type)
    num_query_blocks = _block_count(queries, block_components)
    num_candidate_blocks = _block_count(candidates, block_components)
    blocked_dfs = (
        _assign_block_pairs(
            queries,
            _hash_block_id(num_query_blocks),
            _explode_block_ids(num_candidate_blocks),
        ),
        _assign_block_pairs(
            candidates,
            _explode_block_ids(num_query_blocks),
            _hash_block_id(num_candidate_blocks),
        ),
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, candidate_block, k, skip_own_id)

    prepare_session(candidates.sparkSession)
    grouped = [df.groupBy("query_block", "candidate_block") for df in blocked_dfs]
    schema_ddl = f"query_id long, vec_id long, score {value_type}"
    matches_df = (
        grouped[0].cogroup(grouped[1]).applyInArrow(search_block_pair, schema_ddl)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def is_finite_vector(vector: Column) -> Column:
    """Return whether all components are finite, or null for a null vector or component."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def _filter_valid_vectors(vectors: DataFrame, value_type: str) -> DataFrame:
    return vectors.where(
        isnotnull("vec_id") & is_finite_vector(col("embedding"))
    ).select(col("vec_id").cast("long"), col("embedding").cast(f"array<{value_type}>"))


def _block_count(vectors: DataFrame, block_components: int) -> int:
    num_rows, dim = vectors.select(count("*"), F.max(size("embedding"))).first()
    return num_rows * (dim or 1) // block_components + 1


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _assign_block_pairs(
    vectors: DataFrame, query_block: Column, candidate_block: Column
) -> DataFrame:
    return vectors.select(
        query_block.alias("query_block"),
        candidate_block.alias("candidate_block"),
        col("vec_id").alias("id"),
        col("embedding").alias("vector"),
    )


def _search_blocks(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    max_dims = (
        pc.max(pc.list_value_length(table["vector"])) for table in (queries, candidates)
    )
    dim = max(max_dim.as_py() or 1 for max_dim in max_dims)
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"], dim)
    candidate_matrix = _to_matrix(candidates["vector"], dim)

    # Running top-k pairs, ordered by query and rank, and the score threshold for new pairs.
    top_query_rows = np.empty(0, int)
    top_ids = np.empty(0, int)
    top_scores = np.empty(0, query_matrix.dtype)
    thresholds = np.full(len(query_matrix), -np.inf)
    for query_rows, candidate_rows in iter_candidate_pairs(
        query_matrix, candidate_matrix, thresholds
    ):
        if skip_own_id:
            not_self = query_ids[query_rows] != candidate_ids[candidate_rows]
            query_rows = query_rows[not_self]
            candidate_rows = candidate_rows[not_self]
        scores = np.einsum(
            "ij,ij->i", query_matrix[query_rows], candidate_matrix[candidate_rows]
        )
        qualifies = scores >= thresholds[query_rows]
        top_query_rows = np.append(top_query_rows, query_rows[qualifies])
        top_ids = np.append(top_ids, candidate_ids[candidate_rows[qualifies]])
        top_scores = np.append(top_scores, scores[qualifies])

        order = np.lexsort((top_ids, -top_scores, top_query_rows))
        ranks = concat_ranges(0, np.bincount(top_query_rows))
        kth_idx = order[ranks == k - 1]
        top_k_idx = order[ranks < k]
        thresholds[top_query_rows[kth_idx]] = top_scores[kth_idx]
        top_query_rows = top_query_rows[top_k_idx]
        top_ids = top_ids[top_k_idx]
        top_scores = top_scores[top_k_idx]
    return pa.table(
        {"query_id": query_ids[top_query_rows], "vec_id": top_ids, "score": top_scores}
    )


def iter_candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the pairs whose inner product may reach the query's threshold.

    The caller increases ``thresholds`` in place between iterations to tighten the pruning.
    """
    if not (len(queries) and len(candidates)):
        return
    query_norms, candidate_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (queries, candidates)
    )
    overflow_limit = 2.0**62 if queries.dtype.kind == "i" else np.finfo(float).max
    if not query_norms.max() * candidate_norms.max() < overflow_limit:
        raise OverflowError("the vectors are too long for their products to be exact")
    norm_order = np.argsort(-candidate_norms, kind="stable")

    # The eigenvectors of the Gram matrix are the right singular vectors.
    scaled = candidates / max(candidate_norms.max(), 1)
    eigenvalues, eigenvectors = np.linalg.eigh(scaled.T @ scaled)
    num_leading = 1 + np.searchsorted(
        eigenvalues[::-1].cumsum(), _LEADING_ENERGY * eigenvalues.sum()
    )
    query_bounds = _upper_bound_vectors(
        queries @ eigenvectors[:, ::-1], query_norms, num_leading
    )
    candidate_bounds = _upper_bound_vectors(
        candidates @ eigenvectors[:, ::-1], candidate_norms, num_leading
    )

    num_scanned, active = 0, np.arange(len(queries))
    pairs_per_slice = _SLICE_COMPONENTS // queries.shape[1] + 1
    while num_scanned < len(candidates):
        max_scores = (
            query_norms[active]
            * candidate_norms[norm_order[num_scanned]]
            * (1 + _BOUND_TOLERANCE)
        )
        active = active[max_scores >= thresholds[active]]
        if not len(active):
            return
        # Start with small batches so that the thresholds tighten before many pairs are scored.
        batch = norm_order[
            num_scanned : num_scanned
            + min(num_scanned, _PAIRS_PER_STEP // len(active))
            + 16
        ]
        rows, columns = np.nonzero(
            query_bounds[active] @ candidate_bounds[batch].T >= thresholds[active, None]
        )
        for offset in range(0, len(rows), pairs_per_slice):
            yield active[rows[offset : offset + pairs_per_slice]], batch[
                columns[offset : offset + pairs_per_slice]
            ]
        num_scanned += len(batch)


def _upper_bound_vectors(
    rotated: np.ndarray, norms: np.ndarray, num_leading: int
) -> np.ndarray:
    """Return the leading components, residual norm and tolerance term of each vector.

    Inner products of the returned vectors are upper bounds on the true inner products.
    """
    residual_norms = np.linalg.norm(rotated[:, num_leading:], axis=1)
    return np.column_stack(
        (rotated[:, :num_leading], residual_norms, norms * np.sqrt(_BOUND_TOLERANCE))
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), components.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix
