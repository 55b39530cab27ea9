"""Map Shopify products, which traffic is tracked by, to their variants, which stock is tracked by.

There is no product-variant mapping table, so the pairs are derived from the ad catalogue and the
ad metrics, which both contain the two IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract

from marketlens.functions.channels import GOOGLE_ADS, SHOPIFY
from marketlens.functions.columns import is_true
from marketlens.operators.joins import (
    many_to_many_join,
    lookup,
    merge_totals,
    drop_null_keys,
)
from marketlens.plans.ads.entities import NO_ENTITY_ID
from marketlens.plans.ads.metrics import filter_product_grain
from marketlens.plans.stock.levels import stocked_skus
from marketlens.session import materialize

PRODUCT_KEY = ["product_id", "market_place", "sub_source"]

# Ad catalogue ID format: shopify_<country>_<product ID>_<variant ID>.
CATALOGUE_ID_PATTERN = r"(?i)\Ashopify_[a-z]+_([0-9]+)_([0-9]+)\z"


def get_product_variants(listings: DataFrame, ad_performance: DataFrame) -> DataFrame:
    """Return distinct (``product_id``, ``ref_id``) pairs, where ``ref_id`` is the variant ID."""
    catalogue_pairs = (
        listings.select(explode("merchant_products.product_id").alias("entry"))
        .where(col("entry").rlike(CATALOGUE_ID_PATTERN))
        .select(
            *[regexp_extract("entry", CATALOGUE_ID_PATTERN, group) for group in (1, 2)]
        )
    )
    product_ads = filter_product_grain(ad_performance).where(
        (col("source") == GOOGLE_ADS)
        & (col("ref_id") != NO_ENTITY_ID)
        & (col("sku") != NO_ENTITY_ID)
    )
    pairs = catalogue_pairs.union(product_ads.select("ref_id", "sku"))
    return pairs.toDF("product_id", "ref_id").distinct()


def with_variant_stock(
    products: DataFrame, variants: DataFrame, listings: DataFrame, stock: DataFrame
) -> DataFrame:
    """Add ``variant_count``, ``stock`` and ``unresolved`` to totals at ``PRODUCT_KEY`` grain.

    A SKU shared by several variants is counted once.
    """
    shopify_skus = stocked_skus(listings.where(col("which_channel") == SHOPIFY), stock)
    variant_skus = materialize(many_to_many_join(shopify_skus, variants, ["ref_id"]))
    listed_variants = variant_skus.select(*PRODUCT_KEY, "ref_id").distinct()
    sku_stock = (
        drop_null_keys(variant_skus, ["base_sku"])
        .select(*PRODUCT_KEY, "base_sku", "stock")
        .distinct()
    )
    totals = merge_totals(
        [
            listed_variants.select(*PRODUCT_KEY, lit(1).alias("variant_count")),
            sku_stock.select(*PRODUCT_KEY, lit(1).alias("skus"), "stock"),
        ],
        PRODUCT_KEY,
    )
    is_unresolved = (~is_true(col("skus") > 0)).alias("unresolved")
    return (
        lookup(products, totals, PRODUCT_KEY)
        .select(*products.columns, "variant_count", "stock", is_unresolved)
        .fillna(0, ["variant_count", "stock"])
    )
