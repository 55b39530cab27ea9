"""Upsert as a DataFrame transformation. The caller is responsible for writing the result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from marketlens.operators.joins import join_null_safe


def with_audit_dates(df: DataFrame, load_date: date) -> DataFrame:
    """Set both audit dates to ``load_date``; :func:`upsert` restores existing rows' ``created_on``."""
    return df.withColumns({"created_on": lit(load_date), "updated_on": lit(load_date)})


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    insert_only_columns: Sequence[str] = ("created_on",),
) -> DataFrame:
    """Merge ``updates`` into ``target`` using null-safe key matching.

    Both inputs must have the same columns and at most one row per key. An update overwrites every
    column except ``insert_only_columns``, even with nulls, so the operation is idempotent.
    Adds an ``action`` column with the value ``inserted``, ``updated`` or ``kept``.
    """
    old_row, new_row = col("_old"), col("_new")
    joined = join_null_safe(
        target.select(*keys, struct(*updates.columns).alias("_old")),
        updates.select(*keys, struct(*updates.columns).alias("_new")),
        keys,
        "full",
    )
    earliest = coalesce(old_row, new_row)
    latest = coalesce(new_row, old_row)
    action = (
        when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "kept")
        .otherwise("updated")
    )
    return joined.select(
        *[
            (earliest if name in insert_only_columns else latest)[name].alias(name)
            for name in updates.columns
        ],
        action.alias("action"),
    )
