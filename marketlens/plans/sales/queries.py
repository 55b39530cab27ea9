"""Named queries on sales, postage, fees and profit. Only completed lines count as sales.

Where supported, ``start`` (inclusive) and ``end`` (exclusive) filter by order date. An order's
ledger rows and postage are included regardless of their posting date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.channels import AMAZON, EBAY, SHOPIFY
from marketlens.functions.periods import Period, add_months, start_of
from marketlens.operators.filters import (
    filter_by_period,
    filter_by_date_range,
    filter_by_conditions,
)
from marketlens.plans.sales import revenue, settlement, shipping
from marketlens.plans.sales.lines import (
    filter_completed,
    filter_by_scope,
    filter_by_channel,
)
from marketlens.session import materialize, new_scratch_path
from marketlens.settings import DEFAULT_RUN_DATE
from marketlens.sources.tables import Tables


def product_sales_summary(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("product", "fulfilment"),
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate product sales by channel and marketplace, splitting Amazon by fulfilment type.

    ``by`` also accepts ``owner``, ``category_name`` or any other order line column.
    """
    lines = filter_completed(_load_order_lines(Tables(spark, data_dir), start, end))
    return revenue.summarize_sales(lines, ["source_name", "market_place", *by])


def owner_sales_comparison(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare revenue month over month per owner and store, for last month and month to date."""
    return revenue.compute_owner_trend(
        filter_completed(Tables(spark, data_dir).order_transaction), run_date
    )


def scoped_sales(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    source_name: str | None = "SHOPIFY",
    store: str | None = "quillmere",
    owner: str | None = "breorel",
    sku_containing: str | None = "GH1",
) -> DataFrame:
    """Aggregate year-to-date sales for one store, owner and SKU family, by category and SKU."""
    year_to_date = Period.to_date("year", run_date)
    lines = filter_completed(
        Tables(spark, data_dir).order_transaction, period=year_to_date
    )
    scoped_lines = filter_by_scope(lines, source_name, store, owner, sku_containing)
    return revenue.summarize_sales(
        scoped_lines, ["market_place", "category_name", "sku"]
    )


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, SKUs and buyers per channel, monthly and overall."""
    tables = Tables(spark, data_dir)
    lines = filter_completed(tables.order_transaction)
    return revenue.estimate_reach(lines, tables.order_shipping_billing_detail)


def order_lines_with_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """List completed order lines with their customer, carrier, tracking number and destination."""
    tables = Tables(spark, data_dir)
    lines = filter_completed(tables.order_transaction).select(
        "order_item_info", "order_id", "sku", "order_date"
    )
    return shipping.with_shipping(lines, tables.order_shipping_billing_detail)


def carrier_cost(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate shipping costs by carrier, destination country and currency."""
    tables = Tables(spark, data_dir)
    lines = filter_completed(_load_order_lines(tables, start, end))
    shipments = tables.order_shipping_billing_detail
    return shipping.compute_shipping_cost(
        lines, shipments, ["carrier_name", "shipping_country"]
    )


def settlement_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile orders against the settlement ledgers and summarize the result by status.

    The profit reports omit unsettled orders and ledger rows without a completed order. Those
    lines and ledger rows are written to Parquet, with their status, for review.
    """
    tables = Tables(spark, data_dir)
    records = settlement.build_settlement_records(
        tables.order_transaction, tables.order_expenses
    )
    orders = materialize(settlement.classify_orders(records))
    unmatched_records = settlement.find_unmatched_records(records, orders)
    unmatched_records.write.parquet(
        output_dir or new_scratch_path(spark, "unmatched-settlements")
    )
    return settlement.aggregate_by_status(orders)


def _load_order_lines(
    tables: Tables, start: date | None, end: date | None
) -> DataFrame:
    return filter_by_date_range(tables.order_transaction, "order_date", start, end)
