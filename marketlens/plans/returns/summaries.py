"""Aggregations and rankings over normalized returns that need no other tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    percentile_approx,
    trim,
    trunc,
    try_divide,
)

from marketlens.functions.measures import total, whole_units
from marketlens.functions.money import MONEY_TYPE, cents, money_total
from marketlens.operators.joins import drop_null_keys
from marketlens.operators.ranking import asc_nulls_last, top_k

CLOSED_STATUS = "CLOSED"

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def compute_reason_spread(returns: DataFrame) -> DataFrame:
    """Compute returns per affected SKU for each reason. Expects a single currency.

    A high ratio indicates a few problem products; a ratio near 1, a catalogue-wide issue.
    """
    return_count = count("*")
    sku_count = count_distinct("sku")
    returns_per_sku = try_divide(return_count.cast("decimal(20,0)"), sku_count).cast(
        "decimal(18,2)"
    )
    return returns.groupBy("reason").agg(
        return_count.alias("return_count"),
        sku_count.alias("skus_affected"),
        returns_per_sku.alias("returns_per_sku"),
        money_total("amount").alias("refund"),
    )


def compute_total_return_cost(amazon_returns: DataFrame) -> DataFrame:
    """Compute refunds, return postage and their sum per reason. Expects a single currency."""
    refund = money_total("amount")
    label_cost = money_total("label_cost")
    return amazon_returns.groupBy("reason").agg(
        refund.alias("refund"),
        label_cost.alias("label_cost"),
        (refund + label_cost).cast(MONEY_TYPE).alias("true_cost"),
    )


def summarize_open_returns(ebay_returns: DataFrame) -> DataFrame:
    """Count open returns and sum their refunds by status and currency, excluding null statuses."""
    return (
        ebay_returns.where(col("status") != CLOSED_STATUS)
        .groupBy("status", "seller_currency")
        .agg(count("*").alias("return_count"), money_total("amount").alias("refund"))
    )


def get_top_comments_by_amount(returns: DataFrame, limit: int) -> DataFrame:
    """Select the top ``limit`` returns by amount among those with a buyer comment."""
    with_comments = returns.where(trim("comments") != "").withColumn(
        "amount", cents("amount")
    )
    return top_k(with_comments, [], [desc_nulls_last("amount"), "id"], limit)


def summarize_returns(returns: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate returns, orders, units and refunds by channel, currency and ``by``.

    ``by`` accepts any input column or the derived ``month`` column.
    """
    return (
        returns.withColumn("month", trunc("return_date", "month"))
        .groupBy("channel", "ccy", *by)
        .agg(
            count("*").alias("return_count"),
            count_distinct("order_id").alias("order_count"),
            whole_units(total("quantity")).alias("units"),
            money_total("amount").alias("total_refunded"),
        )
    )


def top_k_by_refund(returns: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` values of ``key`` by total refund, per channel and currency."""
    totals = summarize_returns(drop_null_keys(returns, [key]), [key])
    order_by = [desc("total_refunded"), desc("return_count"), key]
    return top_k(totals, ["channel", "ccy"], order_by, k).select(
        "channel", "ccy", "rank", key, "return_count", "total_refunded"
    )


def top_k_by_return_count(
    returns: DataFrame, keys: Sequence[str], k: int, *extra_aggs: Column
) -> DataFrame:
    """Return the top ``k`` values of ``keys`` by ``return_count``, breaking ties by key."""
    counts = returns.groupBy(*keys).agg(count("*").alias("return_count"), *extra_aggs)
    return top_k(counts, [], [desc("return_count"), *asc_nulls_last(*keys)], k)


def estimate_refund_percentiles(returns: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of non-null amounts, per reason.

    The estimates use bounded-size, mergeable sketches, which avoids sorting each group.
    """
    estimates = percentile_approx(
        "amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        drop_null_keys(returns.withColumn("amount", cents("amount")), ["amount"])
        .groupBy("channel", "ccy", "reason")
        .agg(
            count("*").alias("refund_count"),
            *[estimates[i].alias(name) for i, name in enumerate(PERCENTILES)],
            F.max("amount").alias("largest"),
        )
    )
