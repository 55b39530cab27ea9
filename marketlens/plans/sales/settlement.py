"""Reconcile the settlement ledgers with orders, regardless of date and currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from marketlens.functions.channels import EBAY, SOURCE_NAMES, channel_code
from marketlens.functions.columns import is_true, alias_all
from marketlens.functions.money import (
    currency_label,
    from_minor_units,
    marketplace_currency,
    minor_units,
)
from marketlens.operators.joins import join_null_safe, merge_totals, union_all
from marketlens.plans.sales.fees import real_entries
from marketlens.plans.sales.lines import COMPLETED_STATUS

ORDER_KEY = ["source", "order_id"]
MATCHED_STATUS = "matched"

_MEASURES = ("order_lines", "revenue", "ledger_rows", "ledger_amount", "ledger_fee")
_AMOUNT_COLUMNS = ("revenue", "ledger_amount", "ledger_fee")


def build_settlement_records(lines: DataFrame, expenses: DataFrame) -> DataFrame:
    """Union order lines and ledger entries for channels with a ledger, in minor currency units."""
    is_completed = is_true(col("order_status") == COMPLETED_STATUS)
    line_records = lines.where(col("source_name").isin(*SOURCE_NAMES.values())).select(
        channel_code("source_name").alias("source"),
        "order_id",
        marketplace_currency("market_place").alias("ccy"),
        col("order_item_info").alias("id"),
        lit(1).alias("any_lines"),
        is_completed.cast("int").alias("order_lines"),
        when(is_completed, minor_units("order_total")).alias("revenue"),
    )
    is_ebay_credit = (col("source") == EBAY) & ~is_true(col("booking_entry") == "DEBIT")
    ledger_records = real_entries(expenses, *SOURCE_NAMES).select(
        *ORDER_KEY,
        currency_label("currency").alias("ccy"),
        "id",
        lit(1).alias("ledger_rows"),
        minor_units("amount").alias("ledger_amount"),
        (when(is_ebay_credit, -1).otherwise(1) * minor_units("fee")).alias(
            "ledger_fee"
        ),
    )
    return union_all([line_records, ledger_records])


def classify_orders(records: DataFrame) -> DataFrame:
    """Aggregate records by order and currency, and add the order's reconciliation ``status``."""

    def has_zero_count(count_column: str) -> Column:
        # Records are already aggregated, so each window partition has one row per currency.
        return F.sum(count_column).over(Window.partitionBy(*ORDER_KEY)) == 0

    status = (
        when(isnull("order_id"), "no_order_id")
        .when(has_zero_count("any_lines"), "unknown_order")
        .when(has_zero_count("order_lines"), "not_completed")
        .when(has_zero_count("ledger_rows"), "unsettled")
        .otherwise(MATCHED_STATUS)
    )
    totals = merge_totals([records.drop("id")], [*ORDER_KEY, "ccy"])
    return totals.withColumn("status", status).where(_is_countable())


def aggregate_by_status(orders: DataFrame) -> DataFrame:
    """Aggregate orders, sales and ledger entries by channel, status and currency."""
    totals = orders.groupBy("source", "status", "ccy").agg(
        count("order_id").alias("order_count"),
        *[F.sum(name).alias(name) for name in _MEASURES],
    )
    return totals.withColumns(_convert_amounts_to_money())


def find_unmatched_records(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the completed lines and ledger entries of unmatched orders."""
    unmatched_orders = (
        orders.where(col("status") != MATCHED_STATUS)
        .select(*ORDER_KEY, "status")
        .distinct()
    )
    record_type = when(col("order_lines") > 0, "line").otherwise("entry").alias("kind")
    return join_null_safe(
        records.where(_is_countable()), unmatched_orders, ORDER_KEY, "inner"
    ).select(
        record_type,
        "id",
        *ORDER_KEY,
        "status",
        "ccy",
        *alias_all(_convert_amounts_to_money()),
    )


def _is_countable() -> Column:
    return (col("order_lines") > 0) | (col("ledger_rows") > 0)


def _convert_amounts_to_money() -> dict[str, Column]:
    return {name: from_minor_units(name) for name in _AMOUNT_COLUMNS}
