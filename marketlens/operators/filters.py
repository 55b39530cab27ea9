"""Row filters."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from marketlens.functions.columns import all_of, any_of
from marketlens.functions.periods import Period, month_column, start_of
from marketlens.functions.text import contains_ignore_case
from marketlens.operators.joins import semi_join
from marketlens.operators.ranking import with_rank


def filter_by_conditions(
    df: DataFrame,
    equal: Mapping[str, object] | None = None,
    equal_any_case: Mapping[str, str | None] | None = None,
    containing: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Keep rows that match all conditions, ignoring conditions whose value is None.

    Each argument maps column names to values. ``equal`` also accepts a list of allowed values.
    """
    return df.where(
        all_of(
            [
                _matches_value(name, value)
                for name, value in _get_active_conditions(equal)
            ]
            + [
                lower(name) == lower(lit(value))
                for name, value in _get_active_conditions(equal_any_case)
            ]
            + [
                col(name).contains(value)
                for name, value in _get_active_conditions(containing)
            ]
        )
    )


def filter_by_period(df: DataFrame, date_col: str, period: Period) -> DataFrame:
    """Keep rows dated in ``period``, with partition pruning if the table is partitioned by month.

    Parquet statistics don't help here because Spark doesn't use them for TIMESTAMP_NTZ columns.
    """
    if month_column(date_col) in df.columns:
        partition_range = Period(start_of("month", period.start), period.end)
        df = df.where(
            partition_range.contains(col(month_column(date_col)).try_cast("date"))
        )
    return df.where(period.contains(date_col))


def filter_by_date_range(
    df: DataFrame, date_col: str, start: date | None, end: date | None
) -> DataFrame:
    """Keep rows from ``start`` (inclusive) to ``end`` (exclusive). Either bound may be None."""
    if start:
        return filter_by_period(df, date_col, Period(start, end))
    return df.where(col(date_col) < lit(end)) if end else df


def search_text(df: DataFrame, columns: Sequence[str], term: str) -> DataFrame:
    """Keep rows where any of ``columns`` contains ``term`` as a case-insensitive literal."""
    return df.where(any_of(contains_ignore_case(column, term) for column in columns))


def filter_latest_period(df: DataFrame, column: str) -> DataFrame:
    """Keep rows with the maximum value of ``column``.

    Apply this before any other filter. Otherwise it selects the latest period among the remaining
    rows, which can present stale rows as current.
    """
    latest = df.select(F.max(column).alias("_latest")).scalar()
    return df.where(col(column) == latest)


def lookup_records(
    records: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Semi-join ``records`` to ``keys_df`` and add each record's ``position`` within its key."""
    return with_rank(semi_join(records, keys_df, keys), keys, order_by, "position")


def _get_active_conditions(
    conditions: Mapping[str, object] | None,
) -> list[tuple[str, object]]:
    return [
        (name, value) for name, value in (conditions or {}).items() if value is not None
    ]


def _matches_value(name: str, value: object) -> Column:
    is_collection = isinstance(value, Collection) and not isinstance(value, str)
    return col(name).isin(*value) if is_collection else col(name) == value
