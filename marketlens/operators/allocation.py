"""Allocation of order-level facts to products without double counting across order lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    inline_outer,
    lit,
    struct,
)

from marketlens.functions.columns import ColumnOrName
from marketlens.functions.money import even_share
from marketlens.operators.joins import (
    semi_join,
    lookup,
    reset_key_partitioning,
    salted_join,
    drop_null_keys,
)
from marketlens.operators.ranking import top_k

# Maximum number of targets per key to collect into an array. Keys with more use a salted join.
MAX_COLLECTED_TARGETS = 100


def get_distinct_targets(
    lines: DataFrame, keys: Sequence[str], target: str
) -> DataFrame:
    """Return the distinct ``target`` values, including null, for each non-null key."""
    return drop_null_keys(lines, keys).select(*keys, target).distinct()


def allocate_evenly(
    facts: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    target: str,
    amounts: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    alongside: Sequence[Column] = (),
    keep_unmatched: bool = False,
) -> DataFrame:
    """Split each fact's ``amounts`` evenly across the distinct ``target`` values of its key.

    Returns one row per key, ``by`` columns and target, with the summed shares (eight decimal
    places each) and the unsplit ``alongside`` aggregates. With ``keep_unmatched``, facts with no
    matching line are allocated in full to a null target; otherwise they are dropped.

    Shares are aggregated by key before fanning out to targets, which avoids a Cartesian product
    for keys with many facts and many targets. Most keys have few targets and need only one join to
    an array of them. Only hot keys go through a second, salted join.
    """

    def aggregate_shares(df: DataFrame, targets_col: str, divisor: Column) -> DataFrame:
        sums = [
            F.sum(even_share(value, divisor)).alias(name)
            for name, value in amounts.items()
        ]
        return df.groupBy(*keys, *by, targets_col).agg(*sums, *alongside)

    targets = get_distinct_targets(lines, keys, target)
    # Take one extra target to detect keys that exceed the limit.
    top_targets = top_k(targets, keys, [target], MAX_COLLECTED_TARGETS + 1, "_place")
    target_lists = top_targets.groupBy(*keys).agg(
        collect_list(struct(target)).alias("_list")
    )
    num_targets = coalesce(array_size("_list"), lit(1))
    facts_with_targets = lookup(
        facts, target_lists, keys, "left" if keep_unmatched else "inner"
    )
    regular_shares = aggregate_shares(
        facts_with_targets.where(num_targets <= MAX_COLLECTED_TARGETS),
        "_list",
        num_targets,
    )

    target_counts = targets.groupBy(*keys).agg(count("*").alias("_targets"))
    # Both sides start with an inner join to the hot keys, so Spark skips the rest if there are none.
    hot_keys = target_counts.where(col("_targets") > MAX_COLLECTED_TARGETS)
    hot_key_shares = salted_join(
        aggregate_shares(
            lookup(facts, hot_keys, keys, "inner"), "_targets", col("_targets")
        ),
        # Match the lookups' join keys so that all uses of the targets share one scan of the lines.
        lookup(reset_key_partitioning(targets, keys), hot_keys, keys, "inner"),
        keys,
        "_targets",
    )
    return (
        regular_shares.select("*", inline_outer("_list"))
        .drop("_list")
        .unionByName(hot_key_shares.drop("_targets"))
    )


def attribute_to_first_target(
    facts: DataFrame, lines: DataFrame, keys: Sequence[str], target: str
) -> DataFrame:
    """Attribute each fact in full to its key's minimum non-null ``target``, or null if none."""
    min_targets = (
        drop_null_keys(lines, [*keys, target])
        .groupBy(*keys)
        .agg(F.min(target).alias(target))
    )
    return lookup(facts, semi_join(min_targets, facts, keys), keys)
