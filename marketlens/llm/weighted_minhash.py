"""TF-IDF weighted bags of word shingles and their weighted MinHash signatures.

A shingle's weight is its count in the text times ``1 + ln(documents / frequency)``, where frequency
is its exact document frequency. Frequent shingles are those above a threshold: the number of
(document, shingle) pairs in the corpus divided by ``table_size``. There are at most ``table_size``
of them, so their IDF table can be broadcast. The remaining shingles are counted with a shuffle, and
none is frequent enough to cause skew. The threshold only affects where a shingle is counted, not
its weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
)

from marketlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    lookup_sorted,
    mix64,
)
from marketlens.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from marketlens.llm.tasks import ColumnBatch, as_strings, chunk_slices, map_partitions
from marketlens.llm.words import TextBlock
from marketlens.operators.joins import lookup
from marketlens.session import materialize

# Hash buckets per IDF table entry, and how their counts are split up for two-stage aggregation.
_BUCKETS_PER_ENTRY = 4
_SECTIONS = 64
_TASKS_PER_SUM = 1024

# Target number of (document, shingle) pairs per shard when counting shingles not in the IDF table.
_PAIRS_PER_SHARD = 1 << 20

# A shuffle block holds one batch's shingle hashes for one shard, later replaced by their counts.
# Each batch also has a manifest row with the document keys and each shingle's document index.
_SHUFFLE_BLOCK_SCHEMA = (
    "batch long, shard int, content binary, keys binary, shingles long"
)

_DRAW_BITS = 14
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingle hashes, sorted within each text, and their term frequencies."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-shingle ``values`` within each bag."""
        return np.add.reduceat(values, self.bounds[:-1])

    def only(
        self, bag_mask: np.ndarray, weights: np.ndarray
    ) -> tuple[ShingleBags, np.ndarray]:
        """Return the bags selected by ``bag_mask`` and their corresponding ``weights``."""
        sizes = np.diff(self.bounds)
        mask = np.repeat(bag_mask, sizes)
        return (
            ShingleBags(
                self.hashes[mask],
                self.counts[mask],
                lengths_to_offsets(sizes[bag_mask]),
            ),
            weights[mask],
        )


@dataclass(frozen=True)
class IdfModel:
    """Sorted frequent shingles and their IDF, plus a final IDF entry for document frequency 1."""

    shingle_words: int
    frequent: np.ndarray
    idf: np.ndarray
    documents: int
    pairs: int

    @property
    def shards(self) -> int:
        """Number of shards used to count the shingles that are not in the IDF table."""
        return self.pairs // _PAIRS_PER_SHARD + 1

    def idf_of(self, bags: ShingleBags, rare_counts: pa.Array) -> np.ndarray:
        """Return each shingle's IDF, given the ``rare`` column from :func:`with_rare_shingles`."""
        indices = lookup_sorted(self.frequent, bags.hashes)
        is_rare = indices == len(self.frequent)
        frequencies = [
            _decompress_counts(packed, size) if packed else np.ones(size, np.int64)
            for packed, size in zip(
                rare_counts.to_pylist(), bags.sums(is_rare).tolist()
            )
        ]
        idf = self.idf[indices]
        idf[is_rare] = _idf(self.documents, np.concatenate(frequencies))
        return idf

    def held_by(self, min_docs: int, idf: np.ndarray) -> np.ndarray:
        """Return a mask of the IDF values whose document frequency is at least ``min_docs``."""
        return idf < _idf(self.documents, min_docs - 0.5)


def build_shingle_bags(texts: list[str], size: int) -> ShingleBags:
    """Build a non-empty bag of ``size``-word shingles for each text.

    A shorter text gets a single shingle: the hash of its words, or of the raw text if it has none.
    """
    words = TextBlock(texts).words()
    start_indices, hashes = words.shingles(size)
    doc_indices = words.owners[start_indices]
    short_docs = np.flatnonzero(np.diff(words.bounds) < size)
    fallback_hashes = [
        xxhash.xxh3_64_intdigest(
            words.hashes[words.bounds[i] : words.bounds[i + 1]].tobytes()
            or texts[i].encode()
        )
        for i in short_docs
    ]
    insert_at = doc_indices.searchsorted(short_docs)
    hashes = np.insert(hashes, insert_at, np.uint64(fallback_hashes))
    doc_indices = np.insert(doc_indices, insert_at, short_docs)

    doc_range = np.arange(len(texts) + 1)
    for start, end in pairwise(doc_indices.searchsorted(doc_range).tolist()):
        hashes[start:end].sort()
    run_starts = np.flatnonzero(run_start_mask(doc_indices, hashes))
    counts = np.diff(run_starts, append=len(hashes))
    return ShingleBags(
        hashes[run_starts], counts, doc_indices[run_starts].searchsorted(doc_range)
    )


def fit_idf_model(docs: DataFrame, shingle_words: int, table_size: int) -> IdfModel:
    """Fit an IDF model from the exact document frequencies of the shingles above the threshold.

    The first pass counts shingles by hash bucket. A bucket at or below the threshold cannot contain
    a frequent shingle, so the second pass only counts candidates from the few remaining buckets
    (Park, Chen and Yu, 1995).
    """
    texts = docs.select(col("text").cast("string"))
    bucket_counts = _compute_bucket_counts(
        texts, shingle_words, -(-_BUCKETS_PER_ENTRY * table_size // _SECTIONS)
    )
    num_docs = max(docs.count(), 1)
    threshold = min(max(bucket_counts.sum() / table_size, 1), num_docs)
    bucket_mask = docs.sparkSession.sparkContext.broadcast(bucket_counts > threshold)

    def count_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            candidates = [
                hashes[bucket_mask.value[hashes % np.uint64(len(bucket_mask.value))]]
                for hashes in _iter_shingle_hashes(batch, shingle_words)
            ]
            shingles, counts = np.unique(np.concatenate(candidates), return_counts=True)
            yield {"shingle": shingles.view(np.int64), "n": counts}

    table = (
        map_partitions(texts, count_candidates, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(col("n") > float(threshold))
        .toArrow()
    )
    frequent = table["shingle"].to_numpy().view(np.uint64)
    order = frequent.argsort()
    frequencies = np.append(table["n"].to_numpy()[order], 1)
    idf = _idf(num_docs, frequencies)
    return IdfModel(
        shingle_words, frequent[order], idf, num_docs, int(bucket_counts.sum())
    )


def with_rare_shingles(texts: DataFrame, weighting: Broadcast[IdfModel]) -> DataFrame:
    """Add ``rare``, the compressed document frequencies of a text's shingles not in the IDF table.

    The column is null if all of those frequencies are 1. ``texts`` must have the ``DOC_KEY`` and
    ``text`` columns. Only hashes are shuffled to the shards and only counts are shuffled back, in
    one block per batch and shard. Counts are matched to their shingles by position.
    """
    # Sort so that a retried task produces the same batches with the same IDs.
    sorted_df = texts.select(*DOC_KEY, "text").sortWithinPartitions(*DOC_KEY)
    indexed_df = sorted_df.withColumn("row", monotonically_increasing_id())
    blocks = map_partitions(
        indexed_df, partial(_shard_shingles, weighting=weighting), _SHUFFLE_BLOCK_SCHEMA
    )
    # Shards are equally sized, so round-robin assignment balances tasks better than hashing.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartitionById(
        min(num_partitions, weighting.value.shards), "shard"
    )
    count_blocks = blocks.groupBy("shard").applyInArrow(
        _count_shard, _SHUFFLE_BLOCK_SCHEMA
    )
    rare_counts = count_blocks.groupBy("batch").applyInArrow(
        _regroup_counts_by_text, f"{DOC_KEY_SCHEMA}, rare binary"
    )
    return lookup(texts, materialize(rare_counts.distinct()), DOC_KEY)


def pack_idf(bags: ShingleBags, idf: np.ndarray) -> list[bytes]:
    """Compress each bag's IDF values for later use by :func:`compute_shingle_weights`."""
    return [
        _compress_counts(idf[start:end])
        for start, end in pairwise(bags.bounds.tolist())
    ]


def compute_shingle_weights(
    texts: list[str], packed_idf: list[bytes], shingle_words: int
) -> tuple[ShingleBags, np.ndarray]:
    """Return the texts' shingle bags and the TF-IDF weight of each shingle."""
    bags = build_shingle_bags(texts, shingle_words)
    idf = np.concatenate(
        list(map(_decompress_counts, packed_idf, np.diff(bags.bounds).tolist()))
    )
    return bags, bags.counts * idf.view(np.float64)


def weighted_minhash_signatures(
    bags: ShingleBags, weights: np.ndarray, count: int
) -> np.ndarray:
    """Compute a signature of ``count`` hashes for each bag.

    Two signatures match at a given position with probability equal to the bags' weighted Jaccard
    similarity. Implements Ioffe's improved consistent weighted sampling (2010), using the paper's
    notation. A shingle's random draws come from three fixed tables, each indexed by different bits
    of its hash.
    """
    tables = _build_random_tables(count)
    columns = np.arange(count)
    shifts = np.uint64(_DRAW_BITS) * np.arange(len(tables), dtype=np.uint64)[:, None]
    row_indices = (bags.hashes >> shifts).view(np.int64) & (1 << _DRAW_BITS) - 1
    log_weights = np.log(weights).astype(np.float32)[:, None]

    signatures = np.zeros((len(bags.bounds) - 1, count), np.uint64)
    for signature, (start, end) in zip(signatures, pairwise(bags.bounds.tolist())):
        min_log_a = np.full(count, np.inf, np.float32)
        for offset in range(start, end, _SHINGLES_PER_BATCH):
            chunk = slice(offset, min(offset + _SHINGLES_PER_BATCH, end))
            r, log_c, beta = (
                table.take(rows, axis=0)
                for table, rows in zip(tables, row_indices[:, chunk])
            )
            t = np.floor(log_weights[chunk] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_indices = log_a.argmin(axis=0), columns
            samples = bags.hashes[chunk][min_indices[0]] + t[min_indices].astype(
                np.int64
            ).view(np.uint64)
            np.copyto(signature, samples, where=log_a[min_indices] < min_log_a)
            min_log_a = np.minimum(min_log_a, log_a[min_indices])
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split the last axis into ``num_bands`` equal LSH bands and hash each, seeded by its index."""
    *leading_dims, num_hashes = signatures.shape
    rows = np.moveaxis(
        signatures.reshape(*leading_dims, num_bands, num_hashes // num_bands), -1, 0
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in rows:
        keys = mix64(keys * GOLDEN_RATIO_64 + row)
    return keys.view(np.int64)


@cache
def _build_random_tables(count: int) -> tuple[np.ndarray, ...]:
    """Build lookup tables of r, ln c and beta, with r, c ~ Gamma(2, 1) and beta ~ Uniform(0, 1)."""

    def uniform(stream: int) -> np.ndarray:
        bits = mix64(np.arange(count << _DRAW_BITS) + (stream << 40)) >> np.uint64(41)
        return (bits.astype(np.float32).reshape(-1, count) + 0.5) / 2**23

    return (
        -np.log(uniform(0) * uniform(1)),
        np.log(-np.log(uniform(2) * uniform(3))),
        uniform(4),
    )


def _idf(num_docs: int, frequencies: np.ndarray) -> np.ndarray:
    return 1 + np.log(num_docs / frequencies)


def _shard_shingles(
    batches: Iterable[pa.RecordBatch], weighting: Broadcast[IdfModel]
) -> Iterator[ColumnBatch]:
    frequent = weighting.value.frequent
    shingle_words = weighting.value.shingle_words
    num_shards = weighting.value.shards
    for batch in batches:
        texts = batch["text"]
        chunk_bags = [
            build_shingle_bags(as_strings(texts[chunk]), shingle_words)
            for chunk in chunk_slices(texts)
        ]
        shingles = np.concatenate([bags.hashes for bags in chunk_bags])
        sizes = np.concatenate([np.diff(bags.bounds) for bags in chunk_bags])
        # Range-partition by hash so that reading shards in order keeps each text's shingles sorted.
        shard_ids = ((shingles >> 32) * num_shards >> 32).astype(
            np.min_scalar_type(num_shards)
        )
        rare_indices = np.flatnonzero(
            lookup_sorted(frequent, shingles) == len(frequent)
        )
        if not len(rare_indices):
            continue
        rare_indices = rare_indices[shard_ids[rare_indices].argsort(kind="stable")]
        starts = np.flatnonzero(run_start_mask(shard_ids[rare_indices]))
        batch_id = batch["row"].to_numpy()[:1]
        yield {
            "batch": batch_id.repeat(len(starts)),
            "shard": shard_ids[rare_indices[starts]].astype(np.int32),
            "content": _to_binary_array(shingles[rare_indices], starts),
            "keys": [None] * len(starts),
            "shingles": np.diff(starts, append=len(rare_indices)),
        }
        doc_indices = np.repeat(np.arange(len(texts)), sizes)[rare_indices]
        yield {
            "batch": batch_id,
            "shard": (mix64(batch_id) % num_shards).astype(np.int32),
            "content": [_compress_counts(np.diff(doc_indices, prepend=0))],
            "keys": [np.stack([batch[name].to_numpy() for name in DOC_KEY]).tobytes()],
            "shingles": [len(rare_indices)],
        }


def _count_shard(shard: pa.Table) -> pa.Table:
    """Replace each shingle hash in the shard's blocks with its count. Manifests are unchanged."""
    blocks, manifests = _split_blocks_and_manifests(shard)
    shingles = np.frombuffer(b"".join(blocks["content"].to_pylist()), np.int64)
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    starts = lengths_to_offsets(blocks["shingles"].to_numpy())[:-1]
    field = blocks.field("content")
    content = _to_binary_array(counts.astype(np.uint32)[inverse], starts).cast(
        field.type
    )
    count_blocks = blocks.set_column(
        blocks.column_names.index(field.name), field, content
    )
    return pa.concat_tables([count_blocks, manifests]).combine_chunks()


def _regroup_counts_by_text(batch: pa.Table) -> pa.Table:
    """Regroup a batch's shingle counts by text, keeping only texts with a count above 1."""
    blocks, manifests = _split_blocks_and_manifests(batch)
    [manifest] = manifests.to_pylist()
    keys = np.frombuffer(manifest["keys"], np.int64).reshape(len(DOC_KEY), -1)
    doc_indices = _decompress_counts(manifest["content"], manifest["shingles"]).cumsum()
    counts = np.frombuffer(
        b"".join(blocks.sort_by("shard")["content"].to_pylist()), np.uint32
    )

    overlapping_docs = np.flatnonzero(np.bincount(doc_indices[counts > 1]))
    offsets = lengths_to_offsets(np.bincount(doc_indices))
    counts = counts[doc_indices.argsort(kind="stable")].astype(np.int64)
    rare_counts = [
        _compress_counts(counts[offsets[i] : offsets[i + 1]]) for i in overlapping_docs
    ]
    return pa.table(
        [*keys[:, overlapping_docs], pa.array(rare_counts, batch["content"].type)],
        [*DOC_KEY, "rare"],
    )


def _split_blocks_and_manifests(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    return table.filter(table["keys"].is_null()), table.filter(table["keys"].is_valid())


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` into an Arrow binary array with one element per slice."""
    offsets = pa.array(np.append(starts, len(values)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _iter_shingle_hashes(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for chunk in chunk_slices(batch["text"]):
        yield build_shingle_bags(as_strings(batch["text"][chunk]), size).hashes


def _compute_bucket_counts(
    texts: DataFrame, shingle_words: int, section_size: int
) -> np.ndarray:
    """Count the (document, shingle) pairs in each of a fixed number of hash buckets."""
    schema = "section int, counts binary"
    count_partition = partial(
        _count_buckets_in_partition,
        shingle_words=shingle_words,
        section_size=section_size,
    )

    def merge_counts(partials: pa.Table) -> pa.Table:
        total = sum(
            _decompress_counts(packed.as_py(), section_size)
            for packed in partials["counts"]
        )
        return pa.table(
            {"section": partials["section"][:1], "counts": [_compress_counts(total)]}
        )

    sections = (
        map_partitions(texts, count_partition, schema)
        .withColumn("tasks", floor(spark_partition_id() / _TASKS_PER_SUM))
        .groupBy("section", "tasks")
        .applyInArrow(merge_counts, schema)
        .groupBy("section")
        .applyInArrow(merge_counts, schema)
    )
    bucket_counts = np.zeros((_SECTIONS, section_size), np.int64)
    for section, counts in sections.collect():
        bucket_counts[section] = _decompress_counts(counts, section_size)
    return bucket_counts.ravel()


def _count_buckets_in_partition(
    batches: Iterable[pa.RecordBatch], shingle_words: int, section_size: int
) -> Iterator[ColumnBatch]:
    counts = np.zeros(_SECTIONS * section_size, np.int64)
    for batch in batches:
        for hashes in _iter_shingle_hashes(batch, shingle_words):
            np.add.at(counts, (hashes % np.uint64(len(counts))).view(np.int64), 1)
    if counts.any():
        sections = counts.reshape(_SECTIONS, -1)
        yield {
            "section": range(_SECTIONS),
            "counts": [_compress_counts(section) for section in sections],
        }


def _compress_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts, "zstd", asbytes=True)


def _decompress_counts(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.int64)
