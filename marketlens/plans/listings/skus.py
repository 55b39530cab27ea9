"""Match listing SKUs to inventory SKUs and report the status of each match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    struct,
    when,
)

from marketlens.functions.channels import LISTING_KEY
from marketlens.functions.skus import (
    base_by_allowlist,
    base_by_segments,
    has_suffix,
    is_alias,
    resolved_sku,
)
from marketlens.functions.text import trim_white_space
from marketlens.operators.joins import lookup, drop_null_keys
from marketlens.plans.listings.catalogue import get_valid_listings


def get_listed_skus(listings: DataFrame) -> DataFrame:
    """Return the distinct ``resolved_sku`` values of the valid listing rows."""
    return (
        drop_null_keys(get_valid_listings(listings), ["resolved_sku"])
        .select("resolved_sku")
        .distinct()
    )


def clean_skus(skus: DataFrame) -> DataFrame:
    """Add the base SKU that each of the two suffix-stripping rules derives from ``resolved_sku``."""
    return skus.withColumns(
        {
            "by_allowlist": base_by_allowlist("resolved_sku"),
            "by_segments": base_by_segments("resolved_sku"),
        }
    )


def verify_skus(
    skus: DataFrame, stock: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Match each distinct ``resolved_sku`` and all of its cleaned forms against inventory.

    ``base_sku`` is the longest matching candidate, since a rule may strip a real part of a SKU.
    ``status`` is ``exact``, ``cleaned`` or ``ambiguous`` (several candidates) for a match, and
    ``unmatched`` or ``alias`` otherwise, so a failed match can't be mistaken for zero stock.

    ``overrides`` maps ``resolved_sku`` to ``base_sku``. These mappings take precedence and get
    the status ``override``.
    """
    sku = col("resolved_sku")
    sku_forms = clean_skus(skus.select(sku)).withColumns(
        {
            "by_one_pass": base_by_allowlist(sku, passes=1),
            "by_both_rules": base_by_segments("by_allowlist"),
        }
    )
    candidate = explode(array_distinct(array_compact(array(*sku_forms.columns))))
    candidates = sku_forms.withColumn(
        "is_alias", is_alias(trim_white_space(sku))
    ).select(sku, "is_alias", candidate.alias("candidate"))
    inventory = stock.select(col("sku").alias("candidate"), lit(True).alias("stocked"))

    is_match = col("stocked") & ~col("is_alias")
    longest_first = struct(-length("candidate"), "candidate")
    status = (
        when(col("is_alias"), "alias")
        .when(bool_or(is_match & (col("candidate") == sku)), "exact")
        .when(count_if(is_match) == 1, "cleaned")
        .when(count_if(is_match) > 1, "ambiguous")
        .otherwise("unmatched")
    )
    verified = (
        lookup(candidates, inventory.distinct(), ["candidate"])
        .groupBy("resolved_sku", "is_alias")
        .agg(
            F.min(when(is_match, longest_first))["candidate"].alias("base_sku"),
            status.alias("status"),
            count_if(is_match).cast("int").alias("match_count"),
        )
        .drop("is_alias")
    )
    return verified if overrides is None else _apply_overrides(verified, overrides)


def check_bridge_readiness(listings: DataFrame) -> DataFrame:
    """Check whether each listing maps to exactly one clean SKU, and report any blocking issues."""
    is_valid = col("wrong_sku") == 0
    listing_skus = listings.select(
        *LISTING_KEY,
        is_valid.alias("valid"),
        when(is_valid, col("sku")).alias("sku"),
        when(is_valid, resolved_sku()).alias("resolved"),
    )
    # Every SKU has a resolved value, so more pairs than SKUs means a SKU has conflicting mappings.
    is_inconsistent = count_distinct("sku", "resolved") > count_distinct("sku")
    diagnostics = listing_skus.groupBy(*LISTING_KEY).agg(
        count_if("valid").alias("valid_rows"),
        (count("*") - count_if("valid")).alias("flagged_rows"),
        count_distinct("resolved").alias("resolved_skus"),
        is_inconsistent.alias("inconsistent_mapping"),
        count_if(is_alias("resolved")).alias("alias_rows"),
        count_if(~is_alias("resolved") & has_suffix("resolved")).alias("suffix_rows"),
    )
    has_single_sku = (col("valid_rows") == 1) & (col("resolved_skus") == 1)
    is_clean = (col("alias_rows") == 0) & (col("suffix_rows") == 0)
    return diagnostics.withColumn("ready", has_single_sku & is_clean)


def _apply_overrides(verified: DataFrame, overrides: DataFrame) -> DataFrame:
    deduped_overrides = overrides.groupBy("resolved_sku").agg(
        F.min("base_sku").alias("chosen")
    )
    return verified.join(deduped_overrides, "resolved_sku", "left").select(
        "resolved_sku",
        coalesce("chosen", "base_sku").alias("base_sku"),
        when(col("chosen").isNotNull(), "override")
        .otherwise(col("status"))
        .alias("status"),
        "match_count",
    )
