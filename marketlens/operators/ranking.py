"""Deduplication, ranking and pagination. For deterministic results, ``order`` must break all ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from marketlens.functions.columns import ColumnOrName
from marketlens.operators.joins import join_null_safe

SortOrder = Sequence[ColumnOrName]

# Spark applies per-group limits before the shuffle for limits up to this threshold.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def asc_nulls_last(*names: str) -> SortOrder:
    """Return the project's standard tie-breaker: ascending by code point, with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Keep the first row per key by ``order``. Each task shuffles one row per key, avoiding skew."""
    return (
        _with_row_number(df, keys, order, "_place")
        .where(col("_place") == 1)
        .drop("_place")
    )


def top_k(
    df: DataFrame, within: Sequence[str], order: SortOrder, k: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per group (overall if ``within`` is empty), ranked from 1."""
    can_push_down_limit = k < int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING))
    rank_fn = _with_row_number if can_push_down_limit else with_rank
    return rank_fn(df, within, order, name).where(col(name) <= k)


def with_rank(
    df: DataFrame, within: Sequence[str], order: SortOrder, name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to very large groups.

    A plain window function would sort an entire group, such as a currency, in one task. Instead,
    rows are eagerly range-partitioned into evenly sized buckets and numbered within each. Only a
    bucket's last group can continue into the next, so a single offset per bucket is enough.
    """
    bucketed, num_buckets = _assign_range_buckets(df, [*within, *order])
    # Structs sort in the same order as the buckets, so the max struct is the bucket's last group.
    bucket_groups = bucketed.where(col("_slice") < num_buckets - 1).groupBy(
        "_slice", *within
    )
    last_group_counts = (
        bucket_groups.agg(count("*").alias("_rows"))
        .groupBy("_slice")
        .agg(F.max(struct(*within, "_rows")).alias("_tail"))
        .select("_slice", "_tail.*")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_slice"))
    offsets = last_group_counts.select(
        (col("_slice") + 1).alias("_slice"), *within, running_count.alias("_carried")
    )

    local_ranks = _with_row_number(
        bucketed.repartitionById(num_buckets, "_slice"),
        ["_slice", *within],
        order,
        name,
    )
    ranked = join_null_safe(local_ranks, broadcast(offsets), ["_slice", *within])
    rank = col(name) + coalesce("_carried", lit(0))
    return ranked.withColumn(name, rank).drop("_slice", "_carried")


def with_pagination(df: DataFrame, order: SortOrder, page_size: int) -> DataFrame:
    """Add 1-based ``position`` and ``page`` columns according to ``order``."""
    _require_positive(page_size=page_size)
    page = expr(f"(position - 1) div {int(page_size)} + 1")
    return with_rank(df, [], order, "position").withColumn("page", page)


def get_sorted_page(
    df: DataFrame, order: SortOrder, page: int, page_size: int
) -> DataFrame:
    """Return one page of ``df`` with a ``position`` column. Early pages avoid a full sort."""
    _require_positive(page=page, page_size=page_size)
    top_rows = top_k(df, [], order, page * page_size, "position")
    return top_rows.where(col("position") > (page - 1) * page_size).orderBy("position")


def _with_row_number(
    df: DataFrame, within: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    window = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn(name, row_number().over(window).cast("bigint"))


def _assign_range_buckets(df: DataFrame, order: SortOrder) -> tuple[DataFrame, int]:
    """Range-partition ``df`` and return it with bucket IDs in ``_slice``, plus the bucket count.

    Every bucket except the last ends with a sampled row and is therefore non-empty. Each consumer
    of a DataFrame would sample different boundaries; converting to an RDD and back pins them for
    all consumers and for task retries.
    """
    partitioned_jdf = (
        df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())._jdf
    )
    spark = df.sparkSession
    rdd = partitioned_jdf.rdd()
    pinned_jdf = spark._jsparkSession.createDataFrame(rdd, partitioned_jdf.schema())
    return DataFrame(pinned_jdf, spark), max(rdd.getNumPartitions(), 1)


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
