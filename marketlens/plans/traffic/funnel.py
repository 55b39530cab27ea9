"""Traffic, sales and ad metrics per listing. Each source is aggregated separately, then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlens.functions.channels import LISTING_KEY
from marketlens.functions.columns import ColumnOrName
from marketlens.functions.measures import percent, ratio, total
from marketlens.functions.money import MONEY_TYPE
from marketlens.operators.aggregates import aggregate_with_ratios
from marketlens.operators.joins import merge_totals, drop_null_keys
from marketlens.plans.ads.entities import NO_ENTITY_ID
from marketlens.plans.sales.lines import select_listing_sales


def compute_organic_funnel(
    traffic: DataFrame, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Aggregate impressions, clicks and conversions, with ``ctr`` and ``cvr`` as fractions."""
    aggregations = {
        "impressions": total("impression"),
        "clicks": total("click"),
        "conversions": total("conversion").cast("decimal(18,2)"),
    }
    rates = {"ctr": ("clicks", "impressions"), "cvr": ("conversions", "clicks")}
    return aggregate_with_ratios(traffic, group_cols, aggregations, rates)


def combine_sales_and_traffic(order_lines: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return revenue and organic funnel metrics for each listing with sales."""
    sales = merge_totals([select_listing_sales(order_lines)], LISTING_KEY)
    funnel = compute_organic_funnel(traffic, LISTING_KEY)
    count_cols = ["impressions", "clicks", "conversions"]
    has_traffic = col("impressions").isNotNull().alias("has_traffic")
    return (
        sales.join(funnel, list(LISTING_KEY), "left")
        .select(*sales.columns, has_traffic, *count_cols, "ctr", "cvr")
        .fillna(0, count_cols)
    )


def compare_paid_and_organic_traffic(
    traffic: DataFrame, product_ads: DataFrame
) -> DataFrame:
    """Return organic and paid impressions and rates, and the paid impression share, per listing."""
    totals = _sum_by_listing(
        _select_organic_metrics(traffic), _select_paid_metrics(product_ads)
    ).where(col("ref_id") != NO_ENTITY_ID)
    total_impressions = col("organic_impressions") + col("paid_impressions")
    prefixes = ("organic", "paid")
    return totals.select(
        *LISTING_KEY,
        "organic_impressions",
        "paid_impressions",
        *[
            ratio(f"{prefix}_clicks", f"{prefix}_impressions").alias(f"{prefix}_ctr")
            for prefix in prefixes
        ],
        *[
            ratio(f"{prefix}_conversions", f"{prefix}_clicks").alias(f"{prefix}_cvr")
            for prefix in prefixes
        ],
        ratio("paid_impressions", total_impressions).alias("paid_share"),
    )


def split_paid_and_organic_revenue(
    order_lines: DataFrame, product_ads: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Split each listing's revenue into paid and organic, with funnel metrics if given ``traffic``.

    Each platform uses its own ad attribution rules, so the organic remainder can be negative.
    ``total_acos`` and ``blended_roas`` compare ad spend with total revenue, not just paid revenue.
    """
    inputs = [select_listing_sales(order_lines), _select_paid_metrics(product_ads)]
    traffic_cols = []
    if traffic is not None:
        inputs.append(_select_organic_metrics(traffic))
        traffic_cols = [
            "organic_impressions",
            "organic_clicks",
            "paid_impressions",
            "paid_clicks",
        ]
    return _sum_by_listing(*inputs).select(
        *LISTING_KEY,
        "revenue",
        *traffic_cols,
        "ad_spend",
        "paid_revenue",
        (col("revenue") - col("paid_revenue"))
        .cast(MONEY_TYPE)
        .alias("organic_revenue"),
        percent("ad_spend", "paid_revenue").alias("acos"),
        ratio("paid_revenue", "ad_spend").alias("roas"),
        percent("ad_spend", "revenue").alias("total_acos"),
        ratio("revenue", "ad_spend").alias("blended_roas"),
    )


def _sum_by_listing(*inputs: DataFrame) -> DataFrame:
    return merge_totals([drop_null_keys(df, LISTING_KEY) for df in inputs], LISTING_KEY)


def _select_organic_metrics(traffic: DataFrame) -> DataFrame:
    return traffic.select(
        *LISTING_KEY,
        col("impression").alias("organic_impressions"),
        col("click").alias("organic_clicks"),
        col("conversion").alias("organic_conversions"),
    )


def _select_paid_metrics(product_ads: DataFrame) -> DataFrame:
    return product_ads.select(
        "ref_id",
        col("source").alias("which_channel"),
        col("marketplace").alias("market_place"),
        col("sub_source_id").alias("sub_source"),
        col("impressions").alias("paid_impressions"),
        col("clicks").alias("paid_clicks"),
        col("orders").alias("paid_conversions"),
        col("spend").alias("ad_spend"),
        col("sales").alias("paid_revenue"),
    )
