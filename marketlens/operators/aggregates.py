"""Aggregation helpers that go beyond a plain ``groupBy``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from marketlens.functions.columns import ColumnOrName, alias_all, recode
from marketlens.functions.measures import percent, ratio, rounded_percent
from marketlens.functions.money import MONEY_TYPE, money_total
from marketlens.functions.periods import Period
from marketlens.operators.filters import filter_by_period
from marketlens.operators.joins import join_null_safe


def aggregate_with_ratios(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    ratios: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Aggregate by key, then compute ratios from the totals to avoid averaging per-row rates."""
    totals = df.groupBy(*keys).agg(*alias_all(sums))
    return totals.withColumns({name: ratio(*pair) for name, pair in ratios.items()})


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row, or global aggregates if ``group_cols`` is empty.

    Uses an aggregation and a join because a window function would process each group in a single
    task. This reads ``df`` twice, so materialize it first if it is expensive to compute.
    """
    if not group_cols:
        return df.withColumns(
            {name: df.agg(expr).scalar() for name, expr in totals.items()}
        )
    return join_null_safe(
        df, df.groupBy(*group_cols).agg(*alias_all(totals)), group_cols
    )


def with_share_of_total(
    df: DataFrame, count_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``count_col`` as a percentage of its group total, rounded to one decimal place."""
    with_totals = with_group_totals(df, group_cols, {"_whole": F.sum(count_col)})
    return with_totals.withColumn(
        output_col, rounded_percent(count_col, "_whole")
    ).drop("_whole")


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate over several named grouping sets in one pass.

    The ``level`` column identifies each row's grouping set, since a null key may be either a real
    null or a column that is not part of the set.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    names_by_grouping_id = {
        sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level
        ): name
        for name, level in levels.items()
    }
    return (
        df.groupingSets([list(level) for level in levels.values()], *keys)
        .agg(grouping_id().alias("_level"), *alias_all(measures))
        .select(recode("_level", names_by_grouping_id).alias("level"), *keys, *measures)
    )


def compare_periods(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    amount: str,
    comparisons: Mapping[str, tuple[Period, Period]],
) -> DataFrame:
    """Sum a monetary amount by key for each named pair of (current, previous) periods.

    Returns ``period``, the keys, ``current_<amount>``, ``previous_<amount>``, ``<amount>_change``
    and ``change_pct``. A key present in only one period gets 0 for the other. The input is scanned
    once, regardless of how many pairs there are or whether they overlap.
    """
    period_cases = [
        (
            period.contains(day),
            struct(lit(name).alias("period"), lit(is_current).alias("_current")),
        )
        for name, pair in comparisons.items()
        for period, is_current in zip(pair, (True, False))
    ]
    earliest_start = min(
        period.start for pair in comparisons.values() for period in pair
    )
    matching_periods = array_compact(
        array(*[when(in_period, label) for in_period, label in period_cases])
    )
    current_col = f"current_{amount}"
    previous_col = f"previous_{amount}"
    change = col(current_col) - col(previous_col)
    return (
        filter_by_period(df, day, Period(earliest_start))
        .select(*keys, amount, inline(matching_periods))
        .groupBy("period", *keys)
        .agg(
            money_total(when(col("_current"), col(amount))).alias(current_col),
            money_total(when(~col("_current"), col(amount))).alias(previous_col),
        )
        .withColumns(
            {
                f"{amount}_change": change.cast(MONEY_TYPE),
                "change_pct": percent(change, previous_col),
            }
        )
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``median_<column>`` per key, averaging the two middle values for an even count.

    Spark's ``median`` buffers a group's values in the memory of a single task. This builds a
    histogram of distinct values first and scans only that. The histogram is small for count data,
    since k distinct counts must sum to at least about k * k / 2.
    """
    histogram = (
        df.unpivot(list(keys), list(columns), "_column", "_value")
        .where(col("_value").isNotNull())
        .groupBy(*keys, "_column", "_value")
        .agg(count("*").alias("_rows"))
    )
    window = Window.partitionBy(*keys, "_column")
    total_count = F.sum("_rows").over(window)
    cumulative_count = F.sum("_rows").over(window.orderBy("_value"))
    is_middle = (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - col("_rows")) <= total_count
    )
    medians = [
        avg(when(col("_column") == name, col("_value"))).alias(f"median_{name}")
        for name in columns
    ]
    return (
        histogram.withColumn("_middle", is_middle)
        .where("_middle")
        .groupBy(*keys)
        .agg(*medians)
    )
