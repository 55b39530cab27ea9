"""Hotspot reports that rank return reasons and SKUs by refund total, per currency.

Each report takes the normalised returns of a single channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)

from marketlens.functions.measures import (
    most_frequent_value,
    weighted_mode,
    rounded_percent,
    total,
    whole_units,
)
from marketlens.functions.money import rounded_total
from marketlens.operators.allocation import allocate_evenly
from marketlens.operators.joins import semi_join, drop_null_keys
from marketlens.operators.ranking import asc_nulls_last, with_rank
from marketlens.plans.returns.bridge import (
    ORDER_ITEM_KEY,
    UNATTRIBUTED_SKU,
    select_sold_skus,
)

HIGHLIGHTED_RANKS = 3


def rank_return_reasons(returns: DataFrame) -> DataFrame:
    """Aggregate count, share, refund and units per reason, ranked by refund within each currency."""
    reasons = returns.groupBy("ccy", "reason").agg(
        count("*").alias("return_count"),
        rounded_total("refund").alias("total_refunded"),
        whole_units(total("quantity")).alias("units"),
        _last_return_date(),
    )
    # Reason codes are low-cardinality, so window partitions stay small at any return volume.
    rank_window = Window.partitionBy("ccy").orderBy(
        desc("total_refunded"), *asc_nulls_last("reason")
    )
    currency_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = rounded_percent("return_count", F.sum("return_count").over(currency_window))
    return _flag_top_ranks(
        reasons.select(
            "ccy",
            "reason",
            "return_count",
            share.alias("pct_of_count"),
            "total_refunded",
            "units",
            "last_return",
            row_number().over(rank_window).cast("bigint").alias("rank"),
        )
    )


def aggregate_amazon_skus(returns: DataFrame) -> DataFrame:
    """Aggregate returns by currency, SKU and ASIN, with the most frequent reason and marketplace.

    ``top_reason`` is null for rows without an ASIN, since there is no listing to fix.
    """
    top_reason = when(
        isnotnull("asin"), most_frequent_value("reason", count_nulls=True)
    )
    return (
        drop_null_keys(returns, ["sku"])
        .groupBy("ccy", "sku", "asin")
        .agg(
            count("*").alias("return_count"),
            rounded_total("refund").alias("total_refunded"),
            top_reason.alias("top_reason"),
            total("quantity").alias("units"),
            most_frequent_value("market_place").alias("marketplace"),
            _last_return_date(),
        )
    )


def aggregate_ebay_skus(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate returns by currency and SKU, splitting each evenly across its order item's SKUs.

    Refunds and units sum to the channel totals. Return counts don't, because a split return is
    counted once per SKU.
    """
    # Reason and marketplace are low-cardinality, so returns are pre-aggregated before the SKU join.
    code_columns = ["reason", "market_place_code"]
    allocated = allocate_evenly(
        returns,
        semi_join(select_sold_skus(lines), returns, ORDER_ITEM_KEY),
        ORDER_ITEM_KEY,
        "sku",
        amounts={"refund": "amount", "units": "quantity"},
        by=["ccy", *code_columns],
        alongside=[
            count("*").alias("votes"),
            F.max("return_date").alias("return_date"),
        ],
        keep_unmatched=True,
    )
    sku = coalesce("sku", lit(UNATTRIBUTED_SKU)).alias("sku")
    subtotals = allocated.groupBy("ccy", sku, *code_columns).agg(
        *[F.sum(name).alias(name) for name in ("votes", "refund", "units")],
        F.max("return_date").alias("return_date"),
    )

    weights = {
        f"{c}_votes": F.sum("votes").over(Window.partitionBy("ccy", "sku", c))
        for c in code_columns
    }
    marketplace_weight = when(
        isnotnull("market_place_code"), col("market_place_code_votes")
    )
    return (
        subtotals.repartition("ccy", "sku")
        .withColumns(weights)
        .groupBy("ccy", "sku")
        .agg(
            F.sum("votes").alias("return_count"),
            rounded_total("refund").alias("total_refunded"),
            weighted_mode("reason", col("reason_votes")).alias("top_reason"),
            total("units").cast("decimal(18,1)").alias("units"),
            weighted_mode("market_place_code", marketplace_weight).alias("marketplace"),
            _last_return_date(),
        )
    )


def rank_skus(totals: DataFrame) -> DataFrame:
    """Rank SKU totals by refund within each currency, and flag the top three."""
    tie_breakers = asc_nulls_last(
        *[name for name in ("sku", "asin") if name in totals.columns]
    )
    order_by = [desc("total_refunded"), desc("return_count"), *tie_breakers]
    return _flag_top_ranks(with_rank(totals, ["ccy"], order_by))


def _last_return_date() -> Column:
    return F.max("return_date").cast("string").alias("last_return")


def _flag_top_ranks(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("is_top3", col("rank") <= HIGHLIGHTED_RANKS)
