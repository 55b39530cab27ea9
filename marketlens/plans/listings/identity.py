"""SKU identity resolution: group the SKUs that refer to the same product."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    when,
)

from marketlens.functions.channels import AMAZON
from marketlens.functions.text import non_empty
from marketlens.operators.aggregates import with_group_totals
from marketlens.operators.components import connected_components
from marketlens.operators.joins import lookup, drop_null_keys
from marketlens.plans.listings.catalogue import get_sellable_listings


def build_sku_groups(listings: DataFrame, stock: DataFrame | None = None) -> DataFrame:
    """Return every sellable ``sku`` with ``group_sku``, the minimum SKU in its group.

    Groups are connected components: two SKUs are linked if one is mapped to the other or they
    share an ASIN. If ``stock`` is given, also count each group's SKUs that exist in inventory,
    and set ``inventory_sku`` when there is exactly one.
    """
    listing_skus = get_sellable_listings(listings).select(
        non_empty("sku").alias("listed"),
        non_empty("mapped_sku").alias("mapped"),
        when(col("which_channel") == AMAZON, col("ref_id")).alias("asin"),
    )
    all_skus = listing_skus.select(
        explode(array_compact(array("listed", "mapped"))).alias("sku")
    )
    sku_components = (
        all_skus.distinct()
        .join(
            connected_components(_build_sku_edges(listing_skus)).toDF(
                "sku", "component"
            ),
            "sku",
            "left",
        )
        .withColumn("component", coalesce("component", "sku"))
    )
    aggregates = {"group_sku": F.min("sku"), "group_size": count("*")}
    if stock is None:
        return _with_component_totals(sku_components, aggregates)

    inventory = stock.select("sku").distinct().withColumn("stocked", col("sku"))
    aggregates |= {"stocked_skus": count("stocked"), "inventory_sku": F.min("stocked")}
    return _with_component_totals(
        sku_components.join(inventory, "sku", "left"), aggregates
    ).withColumn("inventory_sku", when(col("stocked_skus") == 1, col("inventory_sku")))


def _build_sku_edges(listing_skus: DataFrame) -> DataFrame:
    """Build mapping and ASIN edges, linking an ASIN's SKUs to its minimum SKU, not pairwise."""
    asin_skus = drop_null_keys(listing_skus, ["asin"]).select(
        "asin", coalesce("listed", "mapped").alias("sku")
    )
    min_skus = asin_skus.groupBy("asin").agg(F.min("sku").alias("hub"))
    asin_edges = lookup(asin_skus, min_skus, ["asin"], "inner").select("sku", "hub")
    return listing_skus.select("listed", "mapped").union(asin_edges)


def _with_component_totals(
    sku_components: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    return with_group_totals(sku_components, ["component"], aggregates).select(
        "sku", *aggregates
    )
