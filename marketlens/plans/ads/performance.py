"""Ad performance by platform, store, campaign, group and product.

Daily rows are aggregated before names are looked up, so joins only process totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from marketlens.functions.channels import AMAZON, EBAY, GOOGLE_ADS
from marketlens.functions.columns import recode
from marketlens.functions.money import UNSPECIFIED
from marketlens.operators.filters import filter_by_conditions
from marketlens.operators.joins import lookup
from marketlens.plans.ads import entities
from marketlens.plans.ads.entities import (
    CAMPAIGN_KEY,
    DESCRIPTION_COLUMNS,
    NO_ENTITY_ID,
    get_current_campaigns,
)
from marketlens.plans.ads.metrics import (
    METRICS,
    filter_campaign_grain,
    aggregate_metrics,
    filter_product_grain,
    with_rates,
)

PLATFORMS = {AMAZON: "Amazon", EBAY: "eBay", GOOGLE_ADS: "Google Ads"}
EBAY_STRATEGIES = {
    entities.EBAY_CPC_TYPE: "Advanced (CPC)",
    entities.EBAY_CPS_TYPE: "Standard (CPS)",
}

ADVERTISED_PRODUCT_KEY = ("source", "marketplace", "sub_source_id", "ref_id", "sku")


def filter_by_store(
    performance: DataFrame, source: int | None, store: str | None
) -> DataFrame:
    """Filter to a platform, or to one of its stores. Return all rows if neither is given."""
    if store is not None and source is None:
        raise ValueError("a store name is ambiguous without its source")
    return filter_by_conditions(performance, equal={"source": source, "ss_name": store})


def aggregate_by_campaign(performance: DataFrame, ppc: DataFrame) -> DataFrame:
    """Aggregate metrics by campaign and marketplace. Campaigns not in ``ppc`` get a null name."""
    totals = aggregate_metrics(
        filter_campaign_grain(performance), [*CAMPAIGN_KEY, "marketplace"]
    )
    enriched = lookup(totals, get_current_campaigns(ppc), CAMPAIGN_KEY).select(
        "source",
        col("parent_id").alias("campaign_id"),
        "marketplace",
        "campaign_name",
        "campaign_type",
        "campaign_status",
        *METRICS,
    )
    return with_rates(enriched, ["acos", "roas", "ctr", "cpc"])


def aggregate_by_platform(performance: DataFrame, ppc: DataFrame) -> DataFrame:
    """Aggregate metrics by platform and marketplace, always splitting eBay by ``strategy``.

    eBay's cost-per-click and cost-per-sale strategies attribute sales differently, so a combined
    total would be meaningless.
    """
    fallback_strategy = coalesce("campaign_type", lit(UNSPECIFIED))
    strategy = when(
        col("source") == EBAY,
        recode("campaign_type", EBAY_STRATEGIES, fallback_strategy),
    )
    campaigns = aggregate_by_campaign(performance, ppc).withColumns(
        {"platform": recode("source", PLATFORMS), "strategy": strategy}
    )
    return with_rates(
        aggregate_metrics(campaigns, ["platform", "strategy", "marketplace"])
    )


def aggregate_by_store(performance: DataFrame, ppc: DataFrame) -> DataFrame:
    """Aggregate metrics by store, marketplace, and current campaign type and bidding strategy."""
    totals = aggregate_metrics(
        filter_campaign_grain(performance), [*CAMPAIGN_KEY, "ss_name", "marketplace"]
    )
    campaigns = entities.get_latest_records(
        ppc.where(col("record_main_type") == "campaign"),
        CAMPAIGN_KEY,
        ["record_subtype", "bidding_strategy"],
    ).withColumnRenamed("record_subtype", "campaign_type")
    group_keys = [
        "source",
        "ss_name",
        "marketplace",
        "campaign_type",
        "bidding_strategy",
    ]
    campaign_count = count("parent_id").alias("campaign_count")
    return with_rates(
        aggregate_metrics(
            lookup(totals, campaigns, CAMPAIGN_KEY), group_keys, campaign_count
        )
    )


def aggregate_by_group_and_asset(performance: DataFrame, ppc: DataFrame) -> DataFrame:
    """Aggregate metrics at ad group, asset group and asset ``level``, and add entity names."""
    is_ad = col("record_type") == "ad"
    is_asset = col("level") == "asset"
    levels = when(is_ad, lit(["ad_group"])).otherwise(lit(["asset_group", "asset"]))
    level_rows = (
        performance.where(col("record_type").isin("ad", "asset"))
        .withColumn("level", explode(levels))
        .withColumn(
            "group_id", when(is_ad, col("child_id")).otherwise(col("parent_id"))
        )
        .withColumn("asset_id", when(is_asset, col("record_id")))
    )
    group_keys = ["level", "source", "marketplace", "group_id", "asset_id"]
    totals = aggregate_metrics(level_rows, group_keys).withColumns(
        {
            "parent_id": when(is_asset, col("group_id")).otherwise(NO_ENTITY_ID),
            "child_id": when(is_asset, col("asset_id")).otherwise(col("group_id")),
        }
    )

    # Groups join on their own ID; assets also need their group's ID in the join key.
    join_keys = ["level", "source", "parent_id", "child_id"]
    entity_records = (
        ppc.where(col("record_main_type").isin("ad_group", "asset_group", "asset"))
        .withColumnRenamed("record_main_type", "level")
        .withColumn(
            "parent_id", when(is_asset, col("parent_id")).otherwise(NO_ENTITY_ID)
        )
    )
    enriched = lookup(
        totals, entities.get_latest_records(entity_records, join_keys), join_keys
    )
    return with_rates(enriched.select(*group_keys, *DESCRIPTION_COLUMNS, *METRICS))


def aggregate_by_product(performance: DataFrame, ppc: DataFrame) -> DataFrame:
    """Aggregate metrics by advertised listing and SKU.

    Amazon rows are included only if their campaign type is known and is not Sponsored Brands,
    whose spend covers multiple products.
    """
    product_rows = filter_product_grain(performance).where(
        col("ref_id") != NO_ENTITY_ID
    )
    product_campaign_totals = aggregate_metrics(
        product_rows, [*ADVERTISED_PRODUCT_KEY, "parent_id"]
    )
    attributable = lookup(
        product_campaign_totals, get_current_campaigns(ppc, AMAZON), CAMPAIGN_KEY
    ).where(
        (col("source") != AMAZON) | (col("campaign_type") != entities.SPONSORED_BRANDS)
    )
    return with_rates(aggregate_metrics(attributable, ADVERTISED_PRODUCT_KEY))
