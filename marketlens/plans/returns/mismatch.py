"""Find potentially misleading listings from SKUs returned as "not as described" (NAD).

SKUs are ranked by NAD returns as a share of their own returns, so that best sellers don't rank
highly on return volume alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from marketlens.functions.channels import AMAZON, EBAY
from marketlens.functions.columns import is_true
from marketlens.functions.measures import rounded_percent
from marketlens.functions.money import rounded_total
from marketlens.functions.text import trim_white_space
from marketlens.operators.joins import lookup, drop_null_keys
from marketlens.operators.ranking import asc_nulls_last, with_rank
from marketlens.plans.listings.catalogue import get_valid_listings, with_listing_details
from marketlens.plans.returns.bridge import with_first_sku

# Each channel's reason code for "not as described". Amazon also has a NOT_AS_DESCRIBED code, but
# rarely uses it.
AMAZON_NAD_REASON = "AMZ-PG-BAD-DESC"
EBAY_NAD_REASON = "NOT_AS_DESCRIBED"

AMAZON_LINK_PREFIX = "https://amazon.example/dp/"
EBAY_LINK_PREFIX = "https://ebay.example/itm/"

BADGE_MIN_COUNT = 3
BADGE_MIN_PCT = 40


def count_amazon_nad_returns(
    returns: DataFrame, nad_reason: str = AMAZON_NAD_REASON
) -> DataFrame:
    """Count NAD returns per SKU, ASIN and marketplace, keeping groups with at least one.

    Unlike other totals, this one isn't grouped by currency, because each marketplace should have
    only one. ``mixed_ccy`` flags rows that violate this assumption.
    """
    is_nad = col("raw_reason") == nad_reason
    currency = when(is_nad, col("currency"))
    return (
        returns.groupBy("sku", "asin", "market_place")
        .agg(
            F.max(currency).alias("ccy"),
            is_true(F.min(currency) != F.max(currency)).alias("mixed_ccy"),
            *_build_nad_aggregates(is_nad),
        )
        .where(col("nad_count") > 0)
    )


def count_ebay_nad_returns(
    returns: DataFrame, lines: DataFrame, nad_reason: str = EBAY_NAD_REASON
) -> DataFrame:
    """Count NAD returns per SKU, item and currency, keeping groups with at least one.

    Returns without a SKU are excluded.
    """
    return (
        drop_null_keys(with_first_sku(returns, lines), ["sku"])
        .groupBy("sku", col("listing_id").alias("item_id"), "ccy")
        .agg(*_build_nad_aggregates(col("raw_reason") == nad_reason))
        .where(col("nad_count") > 0)
    )


def find_amazon_candidates(
    returns: DataFrame, listings: DataFrame, link_prefix: str = AMAZON_LINK_PREFIX
) -> DataFrame:
    """Rank Amazon NAD counts, with listing details joined on ASIN and marketplace."""
    amazon_listings = get_valid_listings(listings, AMAZON).withColumnRenamed(
        "ref_id", "asin"
    )
    listing_keys = ["asin", "market_place"]
    candidates = with_listing_details(
        count_amazon_nad_returns(returns), amazon_listings, listing_keys
    )
    return _rank_candidates(candidates, link_prefix, "asin", ["sku", *listing_keys])


def find_ebay_candidates(
    returns: DataFrame,
    lines: DataFrame,
    listings: DataFrame,
    link_prefix: str = EBAY_LINK_PREFIX,
) -> DataFrame:
    """Rank eBay NAD counts, with the details of one eBay listing joined on SKU."""
    ebay_listings = get_valid_listings(listings, EBAY).withColumn(
        "sku", col("resolved_sku")
    )
    candidates = with_listing_details(
        count_ebay_nad_returns(returns, lines), ebay_listings, ["sku"]
    )
    return _rank_candidates(
        candidates, link_prefix, "item_id", ["sku", "item_id", "ccy"]
    )


def meets_badge_thresholds(
    min_count: int = BADGE_MIN_COUNT, min_pct: int = BADGE_MIN_PCT
) -> Column:
    """Return whether a candidate is urgent, using the rounded percentage that the report shows."""
    return (col("nad_count") >= min_count) & (col("pct_nad") >= min_pct)


def build_review_list(
    candidates: DataFrame,
    previous: DataFrame | None = None,
    min_count: int = BADGE_MIN_COUNT,
    min_pct: int = BADGE_MIN_PCT,
) -> DataFrame:
    """Add ``listing_id``, ``marketplace``, ``badge`` and a final title to one channel's candidates.

    Titles from the ``previous`` list take precedence over current ones, so that rows stay
    recognisable from day to day. They are looked up by SKU, falling back to the listing id
    because SKUs can be renamed.
    """
    is_amazon = "asin" in candidates.columns
    review_list = candidates.withColumns(
        {
            "listing_id": col("asin" if is_amazon else "item_id"),
            "marketplace": coalesce("market_place", lit("")) if is_amazon else lit(""),
            "badge": meets_badge_thresholds(min_count, min_pct).cast("int"),
        }
    )
    previous_title_columns = []
    if previous is not None:
        previous_with_title = previous.where(col("title") != "")
        for key, agg_func in (("sku", max_by), ("listing_id", min_by)):
            previous_title_columns.append(f"_title_by_{key}")
            titles = previous_with_title.groupBy(key).agg(
                agg_func("title", "rank").alias(previous_title_columns[-1])
            )
            review_list = lookup(review_list, titles, [key])
    title = coalesce(*previous_title_columns, trim_white_space("title"), lit(""))
    return review_list.withColumn("title", title).drop(*previous_title_columns)


def compute_threshold_sensitivity(
    candidates: DataFrame, min_counts: Sequence[int], min_pcts: Sequence[int]
) -> DataFrame:
    """Count the candidates that each pair of thresholds would badge, in a single pass."""
    grid = [
        struct(
            lit(min_count).alias("min_count"),
            lit(min_pct).alias("min_pct"),
            count_if(meets_badge_thresholds(min_count, min_pct)).alias("badged"),
        )
        for min_count, min_pct in product(min_counts, min_pcts)
    ]
    return candidates.agg(array(*grid).alias("grid")).select(inline("grid"))


def _build_nad_aggregates(is_nad: Column) -> list[Column]:
    return [
        count("*").alias("total_returns"),
        count_if(is_nad).alias("nad_count"),
        rounded_percent(count_if(is_nad), count("*")).alias("pct_nad"),
        rounded_total(when(is_nad, col("refund"))).alias("nad_refund"),
    ]


def _rank_candidates(
    candidates: DataFrame,
    link_prefix: str,
    listing_column: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    with_links = candidates.withColumn(
        "listing_link", concat(lit(link_prefix), listing_column)
    )
    return with_rank(
        with_links,
        [],
        [desc("pct_nad"), desc("nad_count"), *asc_nulls_last(*tie_breakers)],
    )
