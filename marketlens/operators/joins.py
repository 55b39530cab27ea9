"""Join helpers that avoid double-counting measures and mitigate data skew.

None of them forces a broadcast. Adaptive query execution (AQE) broadcasts a side that turns out
to be small, and otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketlens.functions.columns import all_of
from marketlens.functions.measures import total

# Join keys with more right-side rows than this are salted across multiple tasks.
ROWS_PER_SALT = 100


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with one row per key. Null keys never match.

    AQE only splits a skewed join if both sides read directly from a shuffle. A dimension that was
    just aggregated on the join key retains its partitioning, so all facts for a hot key would end
    up in one task. Recomputing the key forces a separate shuffle for the join.
    """
    return facts.join(reset_key_partitioning(dimension, keys), list(keys), how)


def reset_key_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a no-op expression to ``keys`` so Spark no longer sees ``df`` as partitioned by them."""
    return df.withColumns({key: least(key, key) for key in keys})


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner, left or full join, returning each key column once."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.where(all_of(col(key).isNotNull() for key in keys))


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears at least once in ``other``.

    When pre-filtering for a later join, apply this to per-key aggregates rather than raw rows.
    Spark pushes the filter below the aggregation if it can broadcast the keys; otherwise, each hot
    key has already been reduced to a single row before the join.
    """
    return lookup(
        df, drop_null_keys(other, keys).select(*keys).distinct(), keys, "left_semi"
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not appear in ``other``."""
    return lookup(
        df, drop_null_keys(other, keys).select(*keys).distinct(), keys, "left_anti"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-many inner or left join, salting hot keys.

    Spark detects skew from a join's input size, not its output size. Each key's ``right`` rows are
    therefore hashed into a number of salt buckets proportional to their count, and its ``left``
    rows are replicated to every bucket.
    """
    key_counts = (
        drop_null_keys(right, keys).groupBy(*keys).agg(count("*").alias("_size"))
    )
    hot_keys = key_counts.where(col("_size") > ROWS_PER_SALT)
    sides = (lookup(side, hot_keys, keys) for side in (left, right))
    return salted_join(*sides, keys, "_size", how).drop("_size")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Perform :func:`many_to_many_join` using precomputed row counts.

    On both sides, ``size_col`` holds the key's row count in ``right``. It may be null for small keys.
    """
    num_salts = coalesce(ceil(col(size_col) / ROWS_PER_SALT), lit(1))
    helper_columns = {
        "_salt": pmod(xxhash64(*right.columns), num_salts),
        "_met": lit(True),
    }

    # An explicit partition count stops AQE from coalescing the small salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .repartition(num_partitions, *keys, "_salt")
        .join(right.withColumns(helper_columns).drop(size_col), [*keys, "_salt"], how)
        .where(isnull(size_col) | col("_met"))
        .drop("_salt", "_met")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs``, recording each row's source name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def merge_totals(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by key across ``dfs``, treating missing and null values as 0.

    Equivalent to a full outer join of each input's totals, but needs only one partially aggregated
    shuffle for any number of inputs and cannot fan out. Null keys are grouped together.
    """
    combined = union_all(dfs)
    sums = [
        total(name).cast("bigint" if dtype == "int" else dtype).alias(name)
        for name, dtype in combined.dtypes
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*sums)
