"""Google Shopping performance joined to the merchant catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, inline, lower

from marketlens.functions.channels import GOOGLE_ADS
from marketlens.operators.joins import lookup
from marketlens.operators.ranking import asc_nulls_last, deduplicate_by_key
from marketlens.plans.ads.metrics import (
    METRICS,
    aggregate_metrics,
    filter_product_grain,
    with_rates,
)

CATALOGUE_DETAIL_COLUMNS = ("customer_name", "title", "availability")


def get_active_catalogue(listings: DataFrame) -> DataFrame:
    """Return one row per product of an active merchant, keyed by the lower-case id used in reports.

    Deduplication is needed because the catalogue repeats a product for every feed and language.
    """
    entries = (
        listings.select(inline("merchant_products"))
        .where(col("is_active") == 1)
        .withColumn("record_id", lower("product_id"))
    )
    deduped = deduplicate_by_key(
        entries,
        ["record_id"],
        asc_nulls_last("feed_label", "lan", *CATALOGUE_DETAIL_COLUMNS),
    )
    return deduped.select("record_id", *CATALOGUE_DETAIL_COLUMNS)


def aggregate_by_catalogue_product(
    performance: DataFrame, listings: DataFrame
) -> DataFrame:
    """Aggregate metrics by product and marketplace, adding title, availability and ad account."""
    product_rows = filter_product_grain(performance).where(col("source") == GOOGLE_ADS)
    keys = ["record_id", "item_group", "marketplace"]
    totals = aggregate_metrics(
        product_rows.withColumnRenamed("ref_id", "item_group"), keys
    )
    enriched = lookup(totals, get_active_catalogue(listings), ["record_id"], "inner")
    return with_rates(enriched.select(*keys, *CATALOGUE_DETAIL_COLUMNS, *METRICS))


def roll_up_products(products: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Roll up :func:`aggregate_by_catalogue_product` by ``item_group`` or ``customer_name``."""
    product_count = count_distinct("record_id").alias("product_count")
    return with_rates(
        aggregate_metrics(products, [*group_by, "marketplace"], product_count)
    )
