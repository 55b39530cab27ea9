"""Named queries on the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.filters import filter_by_conditions, search_text
from marketlens.plans.listings import catalogue, identity, skus, titles
from marketlens.sources.tables import Tables


def listing_variants(
    spark: SparkSession,
    data_dir: str,
    channel: int | None = None,
    store: str | None = None,
    ref_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return sellable variants with their resolved SKU and the quantity listed on the channel."""
    sellable = catalogue.get_sellable_listings(
        Tables(spark, data_dir).listing_data, channel
    )
    return catalogue.get_variants(
        filter_by_conditions(
            sellable, equal={"sub_source_name": store, "ref_id": ref_ids}
        )
    )


def listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and variants per channel and marketplace."""
    return catalogue.count_listings(Tables(spark, data_dir).listing_data)


def listing_search_with_bullets(
    spark: SparkSession, data_dir: str, term: str = "décor"
) -> DataFrame:
    """Return listings whose title contains a search term, with bullet points in display order."""
    valid_listings = catalogue.get_valid_listings(Tables(spark, data_dir).listing_data)
    return catalogue.extract_bullet_points(search_text(valid_listings, ["title"], term))


def ebay_title_resolution(
    spark: SparkSession, data_dir: str, allow_flagged: bool = True
) -> DataFrame:
    """Resolve a readable title, with its source, for every eBay item and SKU sold."""
    tables = Tables(spark, data_dir)
    return titles.resolve_titles(
        tables.order_transaction, tables.listing_data, allow_flagged
    )


def sku_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip suffixes from every listing SKU using both the allowlist and the segment rule."""
    return skus.clean_skus(skus.get_listed_skus(Tables(spark, data_dir).listing_data))


def sku_verification(
    spark: SparkSession, data_dir: str, overrides_csv: str | None = None
) -> DataFrame:
    """Match every listing SKU to an inventory SKU and report the match status.

    ``overrides_csv`` is the path to manual overrides, with the header ``resolved_sku,base_sku``.
    """
    tables, overrides = Tables(spark, data_dir), None
    if overrides_csv:
        overrides = spark.read.csv(
            overrides_csv,
            "resolved_sku string, base_sku string",
            header=True,
            enforceSchema=False,
        )
    listed_skus = skus.get_listed_skus(tables.listing_data)
    return skus.verify_skus(listed_skus, tables.inv_final_stock, overrides)


def listing_bridge_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which listings map directly to one inventory SKU, with diagnostics for the rest."""
    return skus.check_bridge_readiness(Tables(spark, data_dir).listing_data)


def sku_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the SKUs that refer to the same product, using SKU mappings and shared ASINs."""
    tables = Tables(spark, data_dir)
    return identity.build_sku_groups(tables.listing_data, tables.inv_final_stock)
