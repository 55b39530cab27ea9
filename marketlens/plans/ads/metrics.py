"""Standard ad metrics and the grains at which they are additive.

``ppc_performance`` reports the same clicks at campaign, ad and search term level. To avoid
double-counting, every aggregation first filters to one ``record_type`` per platform.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketlens.functions.channels import AMAZON, EBAY, GOOGLE_ADS
from marketlens.functions.columns import ColumnOrName, any_of
from marketlens.functions.measures import percent, ratio, total
from marketlens.functions.money import rounded_total

COUNT_METRICS = ("impressions", "clicks")
AMOUNT_METRICS = ("spend", "sales", "orders")
METRICS = COUNT_METRICS + AMOUNT_METRICS

# The record type each platform uses for complete campaign totals and for product-level metrics.
CAMPAIGN_GRAINS = {AMAZON: "ad", EBAY: "campaign", GOOGLE_ADS: "campaign"}
PRODUCT_GRAINS = {AMAZON: "ad", EBAY: "ad", GOOGLE_ADS: "product"}


def filter_campaign_grain(performance: DataFrame) -> DataFrame:
    """Return the rows that sum to campaign totals without double-counting."""
    return _filter_by_grain(performance, CAMPAIGN_GRAINS)


def filter_product_grain(performance: DataFrame) -> DataFrame:
    """Return the rows that report metrics by advertised product."""
    return _filter_by_grain(performance, PRODUCT_GRAINS)


def aggregate_metrics(
    df: DataFrame, keys: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Sum the standard metrics by ``keys``, placing any ``extra_aggs`` before the metric columns."""
    return df.groupBy(*keys).agg(
        *extra_aggs,
        *[total(name).alias(name) for name in COUNT_METRICS],
        *[rounded_total(name).alias(name) for name in AMOUNT_METRICS],
    )


def with_rates(totals: DataFrame, names: Sequence[str] = ("acos", "roas")) -> DataFrame:
    """Add the requested rate columns, derived from the metric totals.

    ``acos`` is spend as a percentage of sales, ``roas`` is sales per unit of spend, ``ctr`` is
    clicks as a percentage of impressions, and ``cpc`` is spend per click.
    """
    rates = {
        "acos": percent("spend", "sales"),
        "roas": ratio("sales", "spend"),
        "ctr": percent("clicks", "impressions"),
        "cpc": ratio("spend", "clicks"),
    }
    return totals.withColumns({name: rates[name] for name in names})


def _filter_by_grain(performance: DataFrame, grains: Mapping[int, str]) -> DataFrame:
    return performance.where(
        any_of(
            (col("source") == source) & (col("record_type") == grain)
            for source, grain in grains.items()
        )
    )
