"""Refund estimation for Amazon returns with a missing refund amount.

A refund is usually close to the price paid, so each return is valued at the most specific price
available, and the refund-to-price ratio is learned from returns with a known refund.
Prices and refunds are only taken from marketplaces that use the same currency as the return.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from marketlens.functions.channels import AMAZON
from marketlens.functions.columns import recode
from marketlens.functions.measures import ratio
from marketlens.functions.money import cents, marketplace_currency
from marketlens.operators.joins import semi_join, lookup
from marketlens.plans.listings.catalogue import get_valid_listings
from marketlens.plans.sales.lines import filter_by_channel

NO_PRICE_SOURCE = "none"


@dataclass(frozen=True)
class RefundModel:
    """Median refund-to-price ratio per price source, and median unit refund per currency."""

    shares: dict[str, float]
    per_unit: dict[str, float]

    def estimate(self, priced_returns: DataFrame) -> DataFrame:
        """Add ``estimated_refund`` to the output of :func:`with_unit_price`.

        The estimate is 0 if a return has no price and there is no known refund in its currency.
        """
        refund_ratio = recode("price_source", self.shares, default=1.0)
        unit_refund = coalesce(
            col("unit_price") * refund_ratio, recode("ccy", self.per_unit)
        )
        estimate = greatest(F.round(unit_refund * col("units"), 2), lit(0.0))
        return priced_returns.withColumn("estimated_refund", estimate)


def with_unit_price(
    returns: DataFrame, order_lines: DataFrame, listings: DataFrame
) -> DataFrame:
    """Add ``ccy``, ``units`` (at least 1), the best ``unit_price`` and its ``price_source``."""
    paid_price = coalesce(
        cents(try_divide("order_total", "quantity")), col("item_price")
    )
    sales = filter_by_channel(order_lines, AMAZON).select(
        "order_id", "asin", "market_place", paid_price.alias("price")
    )
    listing_prices = get_valid_listings(listings, AMAZON).select(
        col("ref_id").alias("asin"), "market_place", cents("price").alias("price")
    )
    ccy = marketplace_currency("market_place")
    returns = returns.withColumn("ccy", ccy)
    sales = sales.withColumn("ccy", ccy)
    returned_order_lines = semi_join(sales, returns, ["order_id"])
    sources_by_priority = {
        "order_item": (returned_order_lines, ["order_id", "asin", "ccy"]),
        "sold_in_marketplace": (sales, ["asin", "market_place"]),
        "listed_in_marketplace": (listing_prices, ["asin", "market_place"]),
        "sold_in_currency": (sales, ["asin", "ccy"]),
        "whole_order": (returned_order_lines, ["order_id", "ccy"]),
    }

    priced_returns = returns
    for name, (source_df, join_keys) in sources_by_priority.items():
        avg_prices = (
            source_df.where(col("price") > 0)
            .groupBy(*join_keys)
            .agg(avg("price").alias(name))
        )
        priced_returns = lookup(priced_returns, avg_prices, join_keys)
    matched_sources = [when(isnotnull(name), name) for name in sources_by_priority]
    return priced_returns.select(
        *returns.columns,
        greatest("qty", lit(1)).alias("units"),
        coalesce(*sources_by_priority).cast("double").alias("unit_price"),
        coalesce(*matched_sources, lit(NO_PRICE_SOURCE)).alias("price_source"),
    )


def train_refund_model(priced_returns: DataFrame) -> RefundModel | None:
    """Fit the model on priced returns with a ``refunded_amount``, or return None if there are none.

    Medians minimise absolute error and are robust to outliers such as goodwill payments.
    """
    unit_refund = ratio(cents("refunded_amount"), "units")
    median_ratio = percentile_approx(ratio(unit_refund, "unit_price"), 0.5).alias(
        "share"
    )
    medians = (
        priced_returns.groupingSets([["price_source"], ["ccy"]], "price_source", "ccy")
        .agg(median_ratio, percentile_approx(unit_refund, 0.5).alias("per_unit"))
        .collect()
    )
    if not medians:
        return None
    return RefundModel(
        shares={
            r.price_source: r.share
            for r in medians
            if r.price_source and r.share is not None
        },
        per_unit={
            r.ccy: r.per_unit for r in medians if r.ccy and r.per_unit is not None
        },
    )
