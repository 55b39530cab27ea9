"""Near-duplicate clustering by the weighted Jaccard similarity of TF-IDF shingles.

Texts that share an LSH band of their weighted MinHash signatures are candidates. Candidates that
meet the similarity threshold are joined by an edge, and each connected component is a cluster.
No candidate is skipped, yet candidate pairs are never materialized as rows:

1. Texts with identical shingles are collapsed into one node. A node is not bucketed if so much of
   its weight is on shingles unique to it that no other text can reach the threshold.
2. A bucket's *pivot* is its node with the most common shingles: among duplicates, the original.
   The nodes of all buckets with the same pivot form a neighbourhood. A task verifies the
   candidates within it and returns just enough edges to connect the similar ones.
3. A large neighbourhood is verified in blocks that each include the pivot, which connects a group
   of duplicates in linear time. Only the unmatched nodes, those outside the neighbourhood's
   largest component, are then compared against every block.

A group of duplicates lowers the IDF of its own shingles, while those of an edit stay rare. With
TF-IDF alone, the same edit would therefore weigh more in a larger group. To compensate, two texts
that both consist mostly of a group's shingles are also hashed and compared by raw shingle counts,
without the IDF, and either measure can produce an edge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from marketlens.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from marketlens.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, key_columns
from marketlens.llm.tasks import ColumnBatch, as_strings, chunk_slices, map_partitions
from marketlens.llm.weighted_minhash import (
    ShingleBags,
    IdfModel,
    band_keys,
    fit_idf_model,
    pack_idf,
    build_shingle_bags,
    compute_shingle_weights,
    weighted_minhash_signatures,
    with_rare_shingles,
)
from marketlens.operators.components import connected_components
from marketlens.operators.joins import semi_join, lookup
from marketlens.session import materialize, materialize_with_cleanup, releasing_shuffles


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    LSH misses a pair of similarity ``s`` with probability ``(1 - s**band_rows)**bands``:
    by default 0.00007 at the threshold, and under one in a billion at 0.9. ``table_size`` is
    explained in :mod:`marketlens.llm.weighted_minhash`. A block holds about ``block_texts`` texts,
    or fewer if they are long. Neither size affects the result. A text is treated as part of a
    duplicate group if most of its shingles occur in at least ``group_texts`` documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5
    table_size: int = 1 << 20
    block_texts: int = 192
    group_texts: int = 4


DEFAULT_SIMILARITY = SimilarityConfig()

# A text occupies one slot in a block (the "places" column) per this many shingles.
_SHINGLES_PER_PLACE = 2048

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_TOLERANCE = 1e-12

# Band key columns for TF-IDF and raw counts. Empty if the text cannot match by that measure.
_BANDS = "bands", "count_bands"


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``cluster_id`` and ``cluster_size`` per row, ignoring other columns.

    ``cluster_id`` is the cluster's lowest ``doc_id``, and is null only if all its ids are null.
    The size counts rows, including duplicate rows. Words are case-insensitive runs of letters and
    digits, and texts are compared in full. A text shorter than a shingle matches texts with the
    same words, and a text without words matches only identical texts. Null text is treated as
    empty. Empty input produces empty output.
    """
    return _assign_clusters(docs, similarity).select(
        "doc_id", col("first.doc_id").alias("cluster_id"), "cluster_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the full row with the lowest ``doc_id`` in each cluster, ordering nulls last.

    Ties are broken by the text hash, then by the remaining columns.
    """
    representative_keys = [col(f"first.{name}") for name in DOC_KEY]
    representatives = _assign_clusters(docs, similarity).where(
        struct(*representative_keys) == struct(*DOC_KEY)
    )
    keyed_docs = docs.select(*key_columns(), struct("*").alias("document"))
    dedup_window = Window.partitionBy(*DOC_KEY).orderBy(
        to_json(col("document").dropFields("text"))
    )
    ranked = semi_join(keyed_docs, representatives, DOC_KEY).withColumn(
        "place", row_number().over(dedup_window)
    )
    return ranked.where(col("place") == 1).select("document.*")


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's id, ``DOC_KEY``, cluster representative (``first``) and cluster size."""
    with releasing_shuffles(docs.sparkSession):
        return materialize_with_cleanup(
            docs.sparkSession, partial(_find_clusters, docs, similarity)
        )


def _find_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    idf_broadcast = docs.sparkSession.sparkContext.broadcast(
        fit_idf_model(docs, similarity.shingle_words, similarity.table_size)
    )
    texts = docs.select(
        *key_columns(), col("doc_id").cast("long"), col("text").cast("string")
    )
    signatures = materialize(
        map_partitions(
            with_rare_shingles(texts, idf_broadcast),
            partial(_sign, weighting=idf_broadcast, similarity=similarity),
            f"{DOC_KEY_SCHEMA}, doc_id long, content binary, places long, bands array<long>, "
            "count_bands array<long>, idf binary, rarity double, text string",
        )
    )
    nodes = materialize(
        signatures.groupBy("content")
        .agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("first"),
            count("*").alias("copies"),
            *[
                first(name).alias(name)
                for name in ("places", *_BANDS, "idf", "rarity", "text")
            ],
        )
        .withColumn("node", monotonically_increasing_id())
    )

    labelled = _with_component(nodes, _connected_components(nodes, similarity))
    clusters = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("cluster_size")
    )
    clusters_by_content = lookup(
        labelled.select("content", "component"), clusters, ["component"], "inner"
    )
    members = lookup(signatures, clusters_by_content, ["content"], "inner")
    return members.select(*DOC_KEY, "doc_id", "first", "cluster_size")


def _connected_components(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a verified edge."""
    node_bands = nodes.select(
        "node", "places", "rarity", explode(concat(*_BANDS)).alias("band")
    )
    pivot = F.min(struct("rarity", "node"))["node"]
    buckets = node_bands.groupBy("band").agg(
        pivot.alias("pivot"), count("*").alias("n")
    )
    members = materialize(
        lookup(node_bands, buckets.where(col("n") > 1), ["band"], "inner")
        .select("pivot", "node", "places")
        .distinct()
    )
    payloads = nodes.where(isnotnull("idf")).select("node", *_BANDS, "idf", "text")

    def find_edges(cell: pa.Table) -> pa.Table:
        return _find_cell_edges(cell, similarity.shingle_words, similarity.threshold)

    def verify_candidates(cells: DataFrame) -> DataFrame:
        grouped = lookup(cells, payloads, ["node"], "inner").groupBy(
            "pivot", "block", "stray_block"
        )
        return materialize(grouped.applyInArrow(find_edges, "a long, b long"))

    members = _assign_blocks(members, "block", similarity.block_texts)
    edges = verify_candidates(_pair_blocks_with_pivot(members))
    components = connected_components(edges)

    multi_block_members = _with_component(members.where(col("blocks") > 1), components)
    extra_edges = verify_candidates(
        _pair_unmatched_with_blocks(
            materialize(multi_block_members), similarity.block_texts
        )
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(components.union(extra_edges))


def _assign_blocks(members: DataFrame, block_col: str, block_size: int) -> DataFrame:
    """Add each neighbourhood's block count and hash its members into those blocks."""
    block_count = ceil(F.sum("places") / block_size).alias(f"{block_col}s")
    with_counts = lookup(
        members, members.groupBy("pivot").agg(block_count), ["pivot"], "inner"
    )
    return with_counts.withColumn(
        block_col, pmod(xxhash64("pivot", "node"), col(f"{block_col}s"))
    )


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(block_count_col) - 1)


def _pair_blocks_with_pivot(members: DataFrame) -> DataFrame:
    block_ids = when(col("node") == col("pivot"), _all_block_ids("blocks")).otherwise(
        array("block")
    )
    return members.select(
        "pivot",
        explode(block_ids).alias("block"),
        lit(0).alias("stray_block"),
        "node",
        col("node").alias("component"),
        lit(True).alias("asks"),
    )


def _pair_unmatched_with_blocks(members: DataFrame, block_size: int) -> DataFrame:
    component_sizes = members.groupBy("pivot", "component").agg(
        F.sum("places").alias("size")
    )
    largest_components = component_sizes.groupBy("pivot").agg(
        F.max(struct("size", "component")).alias("core")
    )
    is_unmatched = col("component") != col("core.component")
    unmatched = (
        lookup(members, largest_components, ["pivot"], "inner")
        .where(is_unmatched)
        .drop("core")
    )
    unmatched = _assign_blocks(unmatched, "stray_block", block_size)
    candidates = lookup(
        members,
        unmatched.select("pivot", "stray_blocks").distinct(),
        ["pivot"],
        "inner",
    )

    columns = "pivot", "block", "stray_block", "node", "component"
    probe_rows = unmatched.withColumn("block", explode(_all_block_ids("blocks")))
    candidate_rows = candidates.withColumn(
        "stray_block", explode(_all_block_ids("stray_blocks"))
    )
    return probe_rows.select(*columns, lit(True).alias("asks")).union(
        candidate_rows.select(*columns, lit(False))
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(nodes, components, ["node"])
    return labelled.withColumn("component", coalesce("component", "node"))


def _sign(
    batches: Iterable[pa.RecordBatch],
    weighting: Broadcast[IdfModel],
    similarity: SimilarityConfig,
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            bags = build_shingle_bags(
                as_strings(batch["text"][chunk]), similarity.shingle_words
            )
            idf = weighting.value.idf_of(bags, batch["rare"][chunk])
            sizes = np.diff(bags.bounds)
            is_shared = weighting.value.held_by(2, idf)
            in_group = (
                2 * bags.sums(weighting.value.held_by(similarity.group_texts, idf))
                > sizes
            )
            bands = _bands(bags, bags.counts * idf, is_shared, similarity)
            count_bands = _bands(
                bags, bags.counts, is_shared & in_group.repeat(sizes), similarity
            )
            # Only bucketed texts can reach verification, so null out text and IDF for the rest.
            has_bands = np.diff(bands.offsets) + np.diff(count_bands.offsets) > 0
            payload_indices = pa.array(np.arange(len(has_bands)), mask=~has_bands)
            shingle_counts = np.column_stack((bags.hashes.view(np.int64), bags.counts))
            slots = sizes // _SHINGLES_PER_PLACE + 1
            yield {
                **{name: batch[name][chunk] for name in (*DOC_KEY, "doc_id")},
                "content": [
                    xxhash.xxh3_128_digest(shingle_counts[start:end])
                    for start, end in pairwise(bags.bounds)
                ],
                "places": np.minimum(slots, -(-similarity.block_texts // 2)),
                "bands": bands,
                "count_bands": count_bands,
                "idf": pa.array(pack_idf(bags, idf)).take(payload_indices),
                "text": batch["text"][chunk].take(payload_indices),
                "rarity": bags.sums(idf) / sizes,
            }


def _bands(
    bags: ShingleBags,
    weights: np.ndarray,
    is_shared: np.ndarray,
    similarity: SimilarityConfig,
) -> pa.Array:
    """Return each text's LSH band keys, empty if its shared weight cannot reach the threshold."""
    min_shared_weight = bags.sums(weights) * similarity.threshold * (1 - 2 * _TOLERANCE)
    can_match = bags.sums(weights * is_shared) >= min_shared_weight
    num_hashes = similarity.bands * similarity.band_rows
    keys = band_keys(
        weighted_minhash_signatures(*bags.only(can_match, weights), num_hashes),
        similarity.bands,
    )
    offsets = lengths_to_offsets(can_match * similarity.bands).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, keys.ravel())


def _find_cell_edges(cell: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Return edges from each probe row (``asks``) to similar candidates in other components."""
    cell = cell.sort_by([("asks", "descending"), ("node", "ascending")])
    nodes = cell["node"].to_numpy()
    components = cell["component"].to_numpy().copy()
    texts = cell["text"].combine_chunks()
    idf = cell["idf"].to_pylist()
    bag_chunks, weight_chunks = zip(
        *[
            compute_shingle_weights(as_strings(texts[chunk]), idf[chunk], shingle_words)
            for chunk in chunk_slices(texts)
        ]
    )
    bags = ShingleBags(
        np.concatenate([part.hashes for part in bag_chunks]),
        np.concatenate([part.counts for part in bag_chunks]),
        lengths_to_offsets(
            np.concatenate([np.diff(part.bounds) for part in bag_chunks])
        ),
    )

    edges = []
    for band_col, weights in zip(_BANDS, (np.concatenate(weight_chunks), bags.counts)):
        has_bands = pc.list_value_length(cell[band_col]).to_numpy() > 0
        rows = np.flatnonzero(has_bands)
        if len(np.unique(components[rows])) < 2:
            continue
        bands = pc.list_flatten(cell[band_col]).to_numpy().reshape(len(rows), -1)
        overlaps = _WeightedOverlaps(*bags.only(has_bands, weights))
        for probe, row in enumerate(rows[cell["asks"].to_numpy()[rows]]):
            min_overlap = (
                (overlaps.totals + overlaps.totals[probe]) * threshold / (1 + threshold)
            )
            min_overlap *= 1 - _TOLERANCE
            can_match = (
                np.minimum(overlaps.shareable, overlaps.shareable[probe]) >= min_overlap
            )
            candidates = probe + np.flatnonzero(
                (can_match & (components[rows] != components[row]))[probe:]
            )
            candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
            if len(candidates):
                matches = rows[
                    candidates[
                        overlaps.between(probe, candidates) >= min_overlap[candidates]
                    ]
                ]
                matched_components, first_indices = np.unique(
                    components[matches], return_index=True
                )
                edges += [(nodes[row], node) for node in nodes[matches[first_indices]]]
                components[np.isin(components, matched_components)] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


class _WeightedOverlaps:
    """Weighted intersections of texts. ``shareable`` is each text's non-unique shingle weight."""

    def __init__(self, bags: ShingleBags, weights: np.ndarray) -> None:
        text_indices = parent_indices(bags.bounds)
        _, shingle_ids, doc_freqs = np.unique(
            bags.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1

        self.totals = np.bincount(text_indices, weights)
        self.shareable = np.bincount(text_indices, weights * is_shared)
        self._shingles = shingle_ids[is_shared]
        self._weights = weights[is_shared]
        self._bounds = text_indices[is_shared].searchsorted(np.arange(len(bags.bounds)))
        self._spread = np.zeros(len(doc_freqs))

    def between(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's overlap with ``probe``: the sum of per-shingle minimum weights."""
        probe_slice = slice(*self._bounds[probe : probe + 2])
        sizes = self._bounds[candidates + 1] - self._bounds[candidates]
        candidate_indices = concat_ranges(self._bounds[candidates], sizes)
        self._spread[self._shingles[probe_slice]] = self._weights[probe_slice]
        min_weights = np.minimum(
            self._spread[self._shingles[candidate_indices]],
            self._weights[candidate_indices],
        )
        self._spread[self._shingles[probe_slice]] = 0
        return np.bincount(
            parent_indices(lengths_to_offsets(sizes)), min_weights, len(candidates)
        )
