"""Per-SKU revenue, selling costs, profit and days of stock cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from marketlens.functions.channels import AMAZON, GOOGLE_ADS, listing_id
from marketlens.functions.measures import as_exact_decimal, ratio, total
from marketlens.functions.money import (
    MONEY_TYPE,
    from_minor_units,
    marketplace_currency,
    rounded_total,
)
from marketlens.functions.periods import Period
from marketlens.operators.allocation import allocate_evenly
from marketlens.operators.joins import merge_totals, union_all
from marketlens.plans.sales.lines import filter_completed
from marketlens.plans.sales.profit import order_costs
from marketlens.plans.stock.levels import stock_per_sku


def compute_profit_and_stock_cover(
    lines: DataFrame,
    expenses: DataFrame,
    product_ads: DataFrame,
    stock: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute revenue, costs, profit and days of stock per SKU and currency for ``period``.

    ``product_ads`` holds that period's spend per advertised product. Spend on a listing with no
    sales is reported under a null SKU.
    """
    completed_lines = filter_completed(lines, period=period)
    sales = completed_lines.select(
        "sku",
        marketplace_currency("market_place").alias("ccy"),
        as_exact_decimal("order_total").alias("revenue"),
        "quantity",
        lit(1).alias("line"),
    )
    amount_columns = ("revenue", "platform_cost", "ad_spend")
    revenue, platform_cost, ad_spend = map(col, amount_columns)
    totals = (
        union_all(
            [
                sales,
                _allocate_platform_costs(completed_lines, expenses),
                _allocate_ad_spend(completed_lines, product_ads),
            ]
        )
        .groupBy("sku", "ccy")
        .agg(
            *[rounded_total(name).alias(name) for name in amount_columns],
            total("quantity").alias("units"),
            count("line").alias("lines"),
        )
        .where((col("lines") > 0) | (platform_cost != 0) | (ad_spend != 0))
    )
    total_sku_units = F.sum("units").over(Window.partitionBy("sku"))
    days_of_stock = ratio(coalesce("stock", lit(0)) * period.days, total_sku_units)
    return totals.join(stock_per_sku(stock), "sku", "left").select(
        "sku",
        "ccy",
        *amount_columns,
        (revenue - platform_cost - ad_spend).cast(MONEY_TYPE).alias("net_profit"),
        when(col("sku").isNotNull(), days_of_stock).alias("days_of_stock"),
    )


def _allocate_platform_costs(
    completed_lines: DataFrame, expenses: DataFrame
) -> DataFrame:
    order_key = ["source_name", "order_id"]
    costs = merge_totals([order_costs(expenses)], [*order_key, "ccy"])
    amounts = {"platform_cost": from_minor_units("platform_cost")}
    return allocate_evenly(
        costs, completed_lines, order_key, "sku", amounts, by=["ccy"]
    )


def _allocate_ad_spend(completed_lines: DataFrame, product_ads: DataFrame) -> DataFrame:
    """Allocate Amazon and Google Ads spend evenly across the SKUs sold under each listing.

    eBay is excluded because it bills ads through the ledger, so they are already a platform cost.
    """
    is_billed_separately = col("source").isin(AMAZON, GOOGLE_ADS)
    listing_skus = completed_lines.where(is_billed_separately).select(
        "source",
        col("market_place").alias("marketplace"),
        col("order_sub_source").alias("sub_source_id"),
        listing_id("source").alias("ref_id"),
        "sku",
    )
    return allocate_evenly(
        product_ads.where(is_billed_separately).withColumn(
            "ccy", marketplace_currency("marketplace")
        ),
        listing_skus,
        ["source", "marketplace", "sub_source_id", "ref_id"],
        "sku",
        amounts={"ad_spend": "spend"},
        by=["ccy"],
        keep_unmatched=True,
    )
