"""Load typed copies of the reports' dated source tables, partitioned by month.

The output directory can be used as input in place of the sources, so that queries read only the
monthly partitions they need.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc

from marketlens.functions.money import cents
from marketlens.functions.periods import month_column
from marketlens.operators.joins import union_with_label
from marketlens.session import run_concurrently
from marketlens.sources.stored_table import StoredTable
from marketlens.sources.tables import Tables


@dataclass(frozen=True)
class DatedTableSpec:
    """A table's date column and its monetary columns, with the primary amount first."""

    day: str
    amounts: tuple[str, ...]


DATED_TABLES = {
    "amazon_returns": DatedTableSpec("request_date", ("refunded_amount", "label_cost")),
    "ebay_returns": DatedTableSpec(
        "request_date", ("seller_refund_amount", "buyer_refund_amount")
    ),
    "order_transaction": DatedTableSpec("order_date", ("order_total",)),
}


def monthly_table(spark: SparkSession, root: str, name: str) -> StoredTable:
    """Return the stored copy of a dated table, partitioned by the first day of each month."""
    date_col = DATED_TABLES[name].day
    return StoredTable(
        spark, f"{root}/{name}", month_column(date_col), trunc(date_col, "month")
    )


def load_source_tables(tables: Tables, root: str) -> None:
    """Overwrite the stored copies with a full load of the sources, casting amounts to decimals.

    The columns of all three sources are validated before any table is written.
    """
    write_tasks = {}
    for name, spec in DATED_TABLES.items():
        source_df = tables[name].drop(month_column(spec.day))
        typed_df = source_df.withColumns(
            {amount: cents(amount) for amount in spec.amounts}
        )
        write_tasks[name] = partial(
            monthly_table(tables.spark, root, name).replace, typed_df
        )
    run_concurrently(tables.spark, write_tasks)


def summarize_monthly_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count, null amount count and date range for each stored table and month."""
    dfs_by_table = {
        name: monthly_table(spark, root, name)
        .read()
        .select(
            col(spec.day).cast("date").alias("day"),
            col(spec.amounts[0]).alias("amount"),
        )
        for name, spec in DATED_TABLES.items()
    }
    return (
        union_with_label(dfs_by_table, "table_name")
        .groupBy("table_name", trunc("day", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("amount").isNull()).alias("missing_amounts"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
