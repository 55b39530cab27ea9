"""Data quality checks for tables and joins. Each check returns its results as a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from marketlens.functions.columns import any_of, is_true, alias_all
from marketlens.functions.measures import rounded_percent, total
from marketlens.functions.money import MONEY_TYPE, cents, money_total
from marketlens.operators.aggregates import with_share_of_total
from marketlens.operators.allocation import get_distinct_targets
from marketlens.operators.joins import (
    semi_join,
    lookup,
    merge_totals,
    union_with_label,
    drop_null_keys,
)

# Ordering is checked in blocks of 2 ** 16 IDs; three passes reduce a 64-bit ID to 16 bits.
_BLOCK_BITS = 16
_BLOCK_STEPS = 3


def compute_value_coverage(
    df: DataFrame, amount_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Return ``row_count``, ``missing`` (null amounts), ``pct_missing`` and ``known_total`` per group."""
    null_count = count_if(col(amount_col).isNull())
    return df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"),
        null_count.alias("missing"),
        rounded_percent(null_count, F.count("*")).alias("pct_missing"),
        money_total(amount_col).alias("known_total"),
    )


def check_grain(
    df: DataFrame, grain: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each column, count the groups at ``grain`` with multiple distinct non-null values.

    A column is ``safe`` if there are none, so adding it to a report at that grain adds no rows.
    """
    multi_value_flags = [(F.min(name) != F.max(name)).alias(name) for name in columns]
    findings = [
        {
            "column_name": lit(name),
            "group_count": F.count("*"),
            "groups_split": count_if(col(name)),
        }
        for name in columns
    ]
    return _aggregate_findings(
        df.groupBy(*grain).agg(*multi_value_flags), findings
    ).withColumn("safe", col("groups_split") == 0)


def measure_join_inflation(
    facts: DataFrame,
    lines: DataFrame,
    key: str,
    target_col: str,
    amount_col: str,
    group_by: Sequence[str],
) -> DataFrame:
    """Measure, per group, how much left-joining facts to lines would overstate ``amount_col``.

    The result is derived from per-key totals and line counts, without running the row-level join.
    ``keys_that_fan_out`` counts the keys that would yield multiple rows with a non-null target.
    """
    key_totals = facts.groupBy(*group_by, key).agg(
        F.count("*").alias("_facts"), money_total(amount_col).alias("_amount")
    )
    line_counts = lines.groupBy(key).agg(
        F.count("*").alias("_lines"), F.count(target_col).alias("_named")
    )
    fans_out = (col("_named") > 1) | ((col("_named") == 1) & (col("_facts") > 1))
    true_total = F.sum("_amount")
    naive_total = F.sum(col("_amount") * coalesce("_lines", lit(1)))
    return (
        lookup(key_totals, semi_join(line_counts, facts, [key]), [key])
        .groupBy(*group_by)
        .agg(
            true_total.cast(MONEY_TYPE).alias("true_total"),
            cents(naive_total).alias("naive_total"),
            cents(naive_total - true_total).alias("overstatement"),
            count_if(fans_out).alias("keys_that_fan_out"),
        )
    )


def summarize_match_outcomes(
    facts: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    target_col: str,
    amount_col: str,
    group_by: Sequence[str],
) -> DataFrame:
    """Count and sum facts per group by whether their key matches one, multiple or no targets."""
    targets = get_distinct_targets(semi_join(lines, facts, keys), keys, target_col)
    target_counts = targets.groupBy(*keys).agg(F.count("*").alias("_targets"))
    outcome = (
        when(col("_targets") == 1, f"one_{target_col}")
        .when(col("_targets") > 1, f"several_{target_col}s")
        .otherwise("unmatched")
    )
    outcomes = (
        lookup(facts, target_counts, keys)
        .groupBy(*group_by, outcome.alias("outcome"))
        .agg(F.count("*").alias("row_count"), money_total(amount_col).alias(amount_col))
    )
    return with_share_of_total(outcomes, "row_count", group_by, "pct_of_count")


def compute_key_coverage(
    left: DataFrame, right: DataFrame, keys: Sequence[str], min_pct: float = 90
) -> DataFrame:
    """For each key column, compute the percentage of distinct ``left`` values found in ``right``."""

    def get_distinct_values(df: DataFrame) -> DataFrame:
        string_keys = df.select(*[col(key).cast("string") for key in keys])
        return drop_null_keys(
            string_keys.unpivot([], list(keys), "key_name", "value"), ["value"]
        ).distinct()

    left_values = get_distinct_values(left)
    matched_values = semi_join(
        get_distinct_values(right), left_values, left_values.columns
    )
    values = union_with_label({"sought": left_values, "found": matched_values}, "side")
    is_found = col("side") == "found"
    findings = [
        {
            "key_name": lit(key),
            "distinct_keys": count_if((col("key_name") == key) & ~is_found),
            "found_keys": count_if((col("key_name") == key) & is_found),
        }
        for key in keys
    ]
    pct_found = rounded_percent("found_keys", "distinct_keys")
    return _aggregate_findings(values, findings).withColumns(
        {"pct_found": pct_found, "trustworthy": is_true(pct_found >= min_pct)}
    )


def check_table(
    df: DataFrame, keys: Sequence[str], date_col: str, sequence: str, min_rows: int
) -> DataFrame:
    """Run four checks, returning ``row_count``, ``violations`` and ``passed`` for each.

    * ``row_floor``: number of rows short of ``min_rows``.
    * ``unique_key``: duplicates among rows with no null key columns.
    * ``required``: rows with a null in ``keys`` or ``date_col``.
    * ``date_order``: rows dated before the previous row by ``sequence``, a unique integer column.
    """
    row_count = col("_rows")
    has_null_key = any_of(col(name).isNull() for name in keys)
    key_counts = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.count(date_col).alias("_dated")
    )
    check_counts = key_counts.select(
        "_rows",
        when(~has_null_key, row_count - 1).alias("_repeats"),
        when(has_null_key, row_count)
        .otherwise(row_count - col("_dated"))
        .alias("_lacking"),
    ).unionByName(_count_descents(df, sequence, date_col), allowMissingColumns=True)
    violations = {
        "row_floor": greatest(min_rows - total(row_count), lit(0)),
        "unique_key": total("_repeats"),
        "required": total("_lacking"),
        "date_order": total("_descents"),
    }
    findings = [
        {"check_name": lit(name), "row_count": total(row_count), "violations": count}
        for name, count in violations.items()
    ]
    return _aggregate_findings(check_counts, findings).withColumn(
        "passed", col("violations") == 0
    )


def profile_codes(
    df: DataFrame,
    column: str,
    documented_codes: Sequence[str],
    normalize_code: Callable[[Column], Column],
    amount: Column,
) -> DataFrame:
    """Return ``row_count``, ``amount`` and ``status`` for every observed or documented ``code``.

    ``normalize_code`` maps a code to its documented base form. ``prefix_twin`` flags base codes
    that appear in the data under multiple variants.
    """
    observed_df = drop_null_keys(df, [column]).select(
        col(column).alias("code"),
        lit(1).alias("row_count"),
        cents(amount).alias("amount"),
    )
    documented_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(documented_codes)).cast("array<string>")).alias("code")
    )
    variant_count = count_if(col("row_count") > 0).over(Window.partitionBy("base_code"))
    status = (
        when(~col("base_code").isin(*documented_codes), "undocumented")
        .when(variant_count == 0, "unused")
        .otherwise("documented")
    )
    return (
        merge_totals([observed_df, documented_df], ["code"])
        .select(
            "code",
            normalize_code(col("code")).alias("base_code"),
            "row_count",
            "amount",
        )
        .withColumns({"status": status, "prefix_twin": variant_count > 1})
    )


def _aggregate_findings(
    df: DataFrame, findings: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per finding, using a global aggregation so empty input still yields them all."""
    structs = [struct(*alias_all(finding)) for finding in findings]
    return df.agg(array(*structs).alias("_findings")).select(inline("_findings"))


def _count_descents(df: DataFrame, sequence: str, value_col: str) -> DataFrame:
    """Count decreases in ``value_col`` between consecutive rows without a single-partition sort.

    Each run of rows is summarized by its first value, last value and number of decreases. Adjacent
    runs are merged hierarchically by ID block, so no window partition exceeds one block.
    """
    runs = drop_null_keys(df, [value_col]).select(
        col(sequence).cast("bigint").alias("_run"),
        col(value_col).alias("_first"),
        col(value_col).alias("_last"),
        lit(0).alias("_descents"),
    )
    block_keys = [shiftright("_run", _BLOCK_BITS)] * _BLOCK_STEPS + [
        col("_run").isNotNull()
    ]
    for block_key in block_keys:
        previous_value = lag("_last").over(Window.partitionBy("_block").orderBy("_run"))
        runs = (
            runs.withColumn("_block", block_key)
            .withColumn("_falls", col("_first") < previous_value)
            .groupBy("_block")
            .agg(
                min_by("_first", "_run").alias("_first"),
                max_by("_last", "_run").alias("_last"),
                (F.sum("_descents") + count_if("_falls")).alias("_descents"),
            )
            .withColumnRenamed("_block", "_run")
        )
    return runs.select("_descents")
