"""Weighted source mixing without sorting or shuffling the documents.

Each document gets a deterministic sampling hash. A source is repeated for as many full epochs as
fit in its target, and the remainder is filled with its documents below a hash threshold. The
threshold is found by building histograms of size by hash bucket and repeatedly refining the bucket
in which the target is reached.

The hashes don't depend on the targets, so mixes are nested: the sample for a larger budget is a
superset of the sample for a smaller one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from marketlens.functions.columns import ColumnOrName
from marketlens.llm.tasks import collect_bounded, columns_except, create_literal_df
from marketlens.operators.joins import join_null_safe

# Sources are weighted by name, so cardinality is low. One row each is collected and broadcast.
MAX_SOURCES = 100_000

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 12

Source = str | None


@dataclass(frozen=True)
class Quota:
    """A source's quota: ``epochs`` copies per document, plus one if ``draw < threshold``."""

    source_size: int
    target: float
    epochs: int
    threshold: int


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the tokens separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def with_sampling_columns(docs: DataFrame, size: Column, seed: int = 0) -> DataFrame:
    """Add the ``size`` (0 if null) and ``draw`` (sampling hash) columns that later steps require.

    Rows with the same id and text get the same hash, so they are sampled or dropped together.
    """
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )
    return docs.withColumns(
        {"size": coalesce(size, lit(0)).cast("long"), "draw": sample_hash}
    )


def collect_source_sizes(docs: DataFrame) -> dict[Source, int]:
    """Return the total size per ``source``, in code point order with the null source last."""
    totals_df = docs.groupBy(col("source").cast("string")).agg(F.sum("size"))
    rows = collect_bounded(totals_df, MAX_SOURCES, "sources")
    return dict(sorted(rows, key=lambda row: (row[0] is None, row[0])))


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate a budget across sources in proportion to weight. Sources without a weight get 0.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed among
    the others. Any budget left once all sources are capped stays unallocated.
    """
    if budget < 0 or max_epochs < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("budget, epochs and weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        fair_share = budget_left * active_weights[source] / weight_left
        targets[source] = min(fair_share, Fraction(max_epochs) * sizes[source])
        budget_left = budget_left - targets[source]
        weight_left = weight_left - active_weights[source]
    return targets


def compute_quotas(
    docs: DataFrame, sizes: Mapping[Source, int], targets: Mapping[Source, Fraction]
) -> dict[Source, Quota]:
    """Compute the quotas that bring each source within half a document of its target.

    ``docs`` is scanned once per histogram level, up to five times, so materialize its ``source``,
    ``size`` and ``draw`` columns first. Each level shuffles at most 4,096 partial sums per source
    and task, regardless of skew.
    """
    epochs, remainders = {}, {}
    for source, size in sizes.items():
        epochs[source], remainders[source] = (
            divmod(targets[source], size) if size else (0, 0)
        )
    remainders = {
        source: remainder for source, remainder in remainders.items() if remainder
    }
    thresholds = dict.fromkeys(sizes, 0)

    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        if not remainders:
            break
        searches = [
            (source, thresholds[source], int(remainder))
            for source, remainder in remainders.items()
        ]
        for row in _find_boundary_buckets(docs, searches, shift).collect():
            remainder = remainders.pop(row.source) - row.size_below
            if row.divisible:
                remainders[row.source] = remainder
            include_bucket = not row.divisible and 2 * remainder >= row.size
            thresholds[row.source] = (row.bucket + include_bucket) << shift
    return {
        source: Quota(
            size, float(targets[source]), int(epochs[source]), thresholds[source]
        )
        for source, size in sizes.items()
    }


def with_copy_counts(docs: DataFrame, quotas: Mapping[Source, Quota]) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and each row's number of ``copies`` in the mix.

    Rows whose source has no quota get 0 copies. Empty input gives empty output.
    """
    quotas_df = create_literal_df(
        docs.sparkSession,
        [
            (name, q.source_size, q.target, q.epochs, q.threshold)
            for name, q in quotas.items()
        ],
        "source string, source_size long, target double, epochs int, threshold long",
    )
    nested_df = docs.drop("source_size", "target", "copies").select(
        col("source").cast("string"), struct("*").alias("document")
    )
    copies = col("epochs") + (col("document.draw") < col("threshold")).cast("int")
    return join_null_safe(nested_df, broadcast(quotas_df), ["source"]).select(
        "document.*", "source_size", "target", coalesce(copies, lit(0)).alias("copies")
    )


def repeat_rows(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies in a zero-based ``epoch`` column."""
    epochs = explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    return docs.where(col("copies") > 0).select(
        *columns_except(docs, ["epoch"]), epochs
    )


def _find_boundary_buckets(
    docs: DataFrame, searches: list[tuple[Source, int, int]], shift: int
) -> DataFrame:
    """Find each source's first bucket from ``low`` where cumulative size exceeds ``missing``."""
    searches_df = create_literal_df(
        docs.sparkSession, searches, "source string, low long, missing long"
    )
    sizes_df = docs.select(col("source").cast("string"), "size", "draw")
    in_range = (col("draw") - col("low")).between(0, (1 << shift + _BITS_PER_LEVEL) - 1)
    histogram_df = (
        join_null_safe(sizes_df, broadcast(searches_df), ["source"], "inner")
        .where(in_range)
        .groupBy("source", "missing", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            (F.min("draw") < F.max("draw")).alias("divisible"),
        )
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    return histogram_df.withColumn("size_below", cumulative_size - col("size")).where(
        (col("missing") - col("size_below")).between(0, col("size") - 1)
    )
