"""Named queries on stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.channels import AMAZON, LISTING_KEY, SHOPIFY
from marketlens.functions.periods import Period
from marketlens.operators.filters import filter_by_period, filter_by_conditions
from marketlens.plans.ads.entities import (
    get_current_campaigns,
    filter_by_campaign_names,
)
from marketlens.plans.ads.performance import aggregate_by_product
from marketlens.plans.stock import health, shopify
from marketlens.plans.traffic.funnel import compute_organic_funnel
from marketlens.settings import DEFAULT_RUN_DATE
from marketlens.sources.tables import Tables


def shopify_product_stock(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Join last month's organic traffic per Shopify product with the stock of its variants."""
    tables = Tables(spark, data_dir)
    traffic = filter_by_period(
        tables.traffic_data, "date", Period.last_completed("month", run_date)
    )
    shopify_traffic = filter_by_conditions(
        traffic, {"which_channel": SHOPIFY}
    ).withColumnRenamed("ref_id", "product_id")
    product_traffic = compute_organic_funnel(
        shopify_traffic, shopify.PRODUCT_KEY
    ).select(*shopify.PRODUCT_KEY, "impressions", "clicks")
    variants = shopify.get_product_variants(tables.listing_data, tables.ppc_performance)
    return shopify.with_variant_stock(
        product_traffic, variants, tables.listing_data, tables.inv_final_stock
    )


def sku_health(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute last month's revenue, platform costs, ad spend, profit and days of stock per SKU."""
    tables = Tables(spark, data_dir)
    last_month = Period.last_completed("month", run_date)
    product_ads = aggregate_by_product(
        filter_by_period(tables.ppc_performance, "date", last_month), tables.ppc
    )
    return health.compute_profit_and_stock_cover(
        tables.order_transaction,
        tables.order_expenses,
        product_ads,
        tables.inv_final_stock,
        last_month,
    )
