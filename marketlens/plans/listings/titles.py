"""Resolve readable titles for eBay items, whose own titles are often missing or garbled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from marketlens.functions.channels import AMAZON, EBAY
from marketlens.functions.columns import recode
from marketlens.functions.skus import resolved_sku
from marketlens.functions.text import is_garbled, non_blank
from marketlens.operators.joins import lookup, drop_null_keys
from marketlens.plans.sales.lines import filter_by_channel

# Title sources, highest priority first.
TITLE_SOURCES = (
    "own",
    "amazon_uk",
    "ebay_sibling",
    "amazon_any",
    "own_corrupted",
    "order_line",
    "flagged",
)
_SOURCE_PRIORITY = {source: priority for priority, source in enumerate(TITLE_SOURCES)}


def resolve_titles(
    lines: DataFrame, listings: DataFrame, allow_flagged: bool = False
) -> DataFrame:
    """Return the best ``title`` and its ``title_source`` per eBay item and SKU in the order lines.

    Item-level and SKU-level candidates are each reduced to the highest-priority title per key
    before the join, so a SKU on many listings causes no fan-out. With ``allow_flagged``, the
    item's own rows whose SKU is flagged as wrong are used as a final fallback.
    """
    is_valid = col("wrong_sku") == 0
    is_readable = ~is_garbled("title")
    is_amazon = col("which_channel") == AMAZON
    is_ebay = col("which_channel") == EBAY
    item_priority = (
        when(is_valid & is_readable, _SOURCE_PRIORITY["own"])
        .when(is_valid, _SOURCE_PRIORITY["own_corrupted"])
        .when((col("wrong_sku") == 1) & allow_flagged, _SOURCE_PRIORITY["flagged"])
    )
    sku_priority = (
        when(is_amazon & (col("market_place") == "UK"), _SOURCE_PRIORITY["amazon_uk"])
        .when(is_ebay & is_readable, _SOURCE_PRIORITY["ebay_sibling"])
        .when(is_amazon, _SOURCE_PRIORITY["amazon_any"])
    )
    item_candidates = _select_title_candidates(
        listings.where(is_ebay), col("ref_id"), item_priority, "title"
    )
    sku_candidates = _select_title_candidates(
        listings.where(is_valid), resolved_sku(), sku_priority, "title"
    ).union(
        _select_title_candidates(
            lines, col("sku"), lit(_SOURCE_PRIORITY["order_line"]), "item_title"
        )
    )

    key_columns = ["item_id", "sku"]
    sold_items = (
        drop_null_keys(filter_by_channel(lines, EBAY), key_columns)
        .select(*key_columns)
        .distinct()
    )
    for key, candidates in (("item_id", item_candidates), ("sku", sku_candidates)):
        best_by_key = F.min(struct("priority", "title")).alias(f"best_by_{key}")
        sold_items = lookup(
            sold_items,
            candidates.groupBy(col("key").alias(key)).agg(best_by_key),
            [key],
        )
    best_candidate = least("best_by_item_id", "best_by_sku")
    source = recode(best_candidate["priority"], dict(enumerate(TITLE_SOURCES)), "none")
    return sold_items.select(
        *key_columns,
        best_candidate["title"].alias("title"),
        source.alias("title_source"),
    )


def _select_title_candidates(
    df: DataFrame, key: Column, priority: Column, title_column: str
) -> DataFrame:
    candidates = df.select(key, priority, non_blank(title_column)).toDF(
        "key", "priority", "title"
    )
    return drop_null_keys(candidates, candidates.columns)
