"""DataFrame comparison: reconciliation of totals, fingerprints and cell-level diffs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    conv,
    count,
    inline_outer,
    lit,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from marketlens.functions.columns import is_true
from marketlens.functions.money import MONEY_TYPE
from marketlens.operators.joins import join_null_safe, merge_totals

# By default, to_json drops null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def reconcile(
    report: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    amount: str,
    tolerance_per_row: Column | Decimal = Decimal(0),
) -> DataFrame:
    """Compare ``amount`` totals between a report and its source for every key in either.

    A key passes if the totals differ by at most ``tolerance_per_row`` times its report row count,
    which allows for per-row rounding in the report.
    """
    report_amounts = report.select(
        *keys, lit(1).alias("report_rows"), col(amount).alias("report_total")
    )
    source_amounts = source.select(*keys, col(amount).alias("source_total"))
    difference = col("report_total") - col("source_total")
    return merge_totals([report_amounts, source_amounts], keys).withColumns(
        {
            "difference": difference.cast(MONEY_TYPE),
            "passed": F.abs(difference) <= col("report_rows") * tolerance_per_row,
        }
    )


def compute_fingerprint(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and a ``digest`` of all values for each group.

    Row hashes are summed, so the digest needs no sort and is independent of row order and
    partitioning, but is still sensitive to duplicate rows.
    """
    row_hash = md5(to_json(struct(*df.columns), _LOSSLESS_JSON))
    hash_sums = [
        F.sum(conv(substring("_hash", start, 16), 16, 10).cast("decimal(28,0)")).cast(
            "string"
        )
        for start in (1, 17)
    ]
    digest = sha2(concat_ws(":", *hash_sums), 256)
    return (
        df.select(*group_cols, row_hash.alias("_hash"))
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"), digest.alias("digest"))
    )


def diff_struct_fields(old: Column, new: Column, columns: Sequence[str]) -> Column:
    """Return an array of (name, old value, new value) strings for the struct fields that differ."""
    field_diffs = [
        when(
            ~old[name].eqNullSafe(new[name]),
            struct(
                lit(name).alias("column_name"),
                old[name].cast("string").alias("old_value"),
                new[name].cast("string").alias("new_value"),
            ),
        )
        for name in columns
    ]
    return array_compact(array(*field_diffs))


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    may_change: Collection[str] = (),
) -> DataFrame:
    """Return one row per added key, removed key and changed cell, using a null-safe join.

    The columns of ``new_df`` are compared. ``allowed`` flags changes to columns in ``may_change``.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    old_row, new_row = col("_old"), col("_new")
    joined_df = join_null_safe(
        old_df.select(*keys, struct(*value_cols).alias("_old")),
        new_df.select(*keys, struct(*value_cols).alias("_new")),
        keys,
        "full",
    )
    change_type = (
        when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .otherwise("changed")
    )
    field_diffs = when(
        change_type == "changed", diff_struct_fields(old_row, new_row, value_cols)
    )
    return (
        joined_df.where(~old_row.eqNullSafe(new_row))
        .select(*keys, change_type.alias("change"), inline_outer(field_diffs))
        .withColumn("allowed", is_true(col("column_name").isin(*may_change)))
    )
