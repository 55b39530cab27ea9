"""Listings and their variants. The table has one row per variant SKU, so many per listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from marketlens.functions.channels import LISTING_KEY
from marketlens.functions.columns import is_true, recode
from marketlens.functions.money import cents
from marketlens.functions.skus import resolved_sku
from marketlens.operators.filters import filter_by_conditions
from marketlens.operators.joins import join_null_safe, lookup, drop_null_keys
from marketlens.operators.ranking import asc_nulls_last, deduplicate_by_key

# Corrections for misspelt fulfilment values in the source data.
FULFILMENT_CORRECTIONS = {"ohter": "other"}


def get_valid_listings(listings: DataFrame, channel: int | None = None) -> DataFrame:
    """Return the rows whose SKU isn't flagged as wrong, adding ``resolved_sku``."""
    fulfilment = recode("fulfilment", FULFILMENT_CORRECTIONS, default=col("fulfilment"))
    valid_listings = filter_by_conditions(
        listings, equal={"wrong_sku": 0, "which_channel": channel}
    )
    return valid_listings.withColumns(
        {"resolved_sku": resolved_sku(), "fulfilment": fulfilment}
    )


def get_sellable_listings(listings: DataFrame, channel: int | None = None) -> DataFrame:
    """Return valid rows, excluding parents, which only group variants and can't be bought."""
    return get_valid_listings(listings, channel).where(~is_true(col("is_parent") == 1))


def with_listing_details(
    df: DataFrame, listings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add title, price, currency and product type from one listing row per join key.

    Deduplication prefers a variant to its parent, then the highest price. The remaining sort
    columns are tie-breakers.
    """
    candidates = drop_null_keys(listings, keys).select(
        *keys,
        "is_child",
        "title",
        cents("price").alias("list_price"),
        col("currency").alias("list_currency"),
        "product_type",
    )
    order_by = [
        desc_nulls_last("is_child"),
        desc_nulls_last("list_price"),
        *asc_nulls_last("title", "list_currency", "product_type"),
    ]
    details = deduplicate_by_key(candidates, keys, order_by).drop("is_child")
    return lookup(df, details, keys).select(*df.columns, *details.drop(*keys).columns)


def get_variants(sellable_listings: DataFrame) -> DataFrame:
    """Return each sellable row with its listing's count of distinct SKUs."""
    counts = sellable_listings.groupBy(*LISTING_KEY).agg(
        count_distinct("resolved_sku").alias("variant_count")
    )
    return join_null_safe(sellable_listings, counts, LISTING_KEY).select(
        "id",
        "ref_id",
        "which_channel",
        "market_place",
        "sub_source_name",
        "resolved_sku",
        "fulfilment",
        "quantity",
        "variant_count",
    )


def count_listings(listings: DataFrame) -> DataFrame:
    """Count valid variant rows and distinct listing ids per channel and marketplace."""
    return (
        get_valid_listings(listings)
        .where(col("is_child") == 1)
        .groupBy("which_channel_name", "market_place")
        .agg(
            count("*").alias("total_rows"),
            count_distinct("ref_id").alias("distinct_listings"),
        )
    )


def extract_bullet_points(listings: DataFrame) -> DataFrame:
    """Explode bullet points in display order, keeping one row for a listing row that has none.

    ``view_order`` is stored as a string and must be compared numerically. Bullets are sorted
    within their array to avoid a shuffle.
    """

    def to_sort_key(bullet: Column) -> Column:
        raw_view_order = bullet["view_order"]
        view_order = when(
            raw_view_order.rlike(r"\A[0-9]{1,9}\z"), raw_view_order.try_cast("int")
        )
        return struct(
            view_order.isNull().alias("unordered"),
            view_order.alias("view_order"),
            bullet["points"].isNull().alias("blank"),
            bullet["points"].alias("points"),
        )

    sorted_bullets = sort_array(transform("bullet_points", to_sort_key))
    return listings.select(
        "*", posexplode_outer(sorted_bullets).alias("index", "bullet")
    ).select(
        "id",
        (col("index") + 1).alias("position"),
        "ref_id",
        "market_place",
        "title",
        "bullet.view_order",
        "bullet.points",
    )
