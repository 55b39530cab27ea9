"""Join normalised returns to their orders for breakdowns and return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    lower,
    min_by,
    struct,
    upper,
)

from marketlens.functions.channels import SOURCE_NAMES
from marketlens.functions.measures import percent, total, whole_units
from marketlens.functions.money import cents, rounded_total
from marketlens.operators.aggregates import aggregate_grouping_sets
from marketlens.operators.joins import semi_join, lookup, merge_totals, drop_null_keys
from marketlens.operators.ranking import with_rank
from marketlens.plans.sales.lines import with_order_context

BREAKDOWN_LEVELS = {
    "channel": ("channel", "ccy"),
    "marketplace": ("channel", "ccy", "market_place"),
    "store": ("channel", "ccy", "market_place", "sub_source_name"),
    "owner": ("channel", "ccy", "owner"),
}


def build_return_details(
    returns: DataFrame, lines: DataFrame, listing_column: str
) -> DataFrame:
    """Enrich one channel's returns with the SKU, date, owner and category of their first order line.

    ``listing_column`` is the order line column that holds the listing id for that channel.
    """
    keys = ["order_id", "listing_id"]
    line = struct("sku", "order_date", "user_name", "category_name")
    first_lines = lines.groupBy(
        "order_id", col(listing_column).alias("listing_id")
    ).agg(min_by(line, "order_item_info").alias("line"))
    return lookup(returns, semi_join(first_lines, returns, keys), keys).select(
        "channel",
        "id",
        "return_date",
        *keys,
        "market_place",
        "sub_source_name",
        "reason",
        "ccy",
        "refund",
        "quantity",
        "line.sku",
        "line.order_date",
        lower("line.user_name").alias("owner"),
        "line.category_name",
    )


def aggregate_return_details(details: DataFrame) -> DataFrame:
    """Aggregate :func:`build_return_details` by channel, marketplace, store and listing owner."""
    measures = {
        "return_count": count("*"),
        "units": whole_units(total("quantity")),
        "refund": rounded_total("refund"),
    }
    return aggregate_grouping_sets(details, BREAKDOWN_LEVELS, measures).select(
        "channel", "ccy", "level", "market_place", "sub_source_name", "owner", *measures
    )


def compute_order_return_rate(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute, per channel and SKU, the percentage of orders with any return in that channel.

    Shopify refunds don't identify a product, so the rate is order-level for every channel: a
    return counts against each SKU in the order.
    """
    order_keys = ["source_name", "order_id"]
    sold = lines.where(col("source_name").isin(*SOURCE_NAMES.values()))
    returned = returns.select(
        upper("channel").alias("source_name"), "order_id"
    ).distinct()
    return (
        lookup(
            sold.select(*order_keys, "sku").distinct(),
            returned.withColumn("hit", lit(1)),
            order_keys,
        )
        .groupBy("source_name", "sku")
        .agg(
            count("order_id").alias("total_orders"),
            count("hit").alias("returned_orders"),
        )
        .withColumn("return_rate_pct", percent("returned_orders", "total_orders"))
    )


def compute_unit_return_rate(
    lines: DataFrame, returns: DataFrame, sku_groups: DataFrame
) -> DataFrame:
    """Compute units returned as a percentage of units sold, per group of equivalent SKUs.

    Returns use listing SKUs while order lines use inventory SKUs, so they are matched through
    ``sku_groups``. A SKU that isn't in any group is treated as its own group.
    """
    sold = lines.select("sku", col("quantity").alias("units_sold"))
    returned = returns.select(
        "sku", lit(1).alias("return_count"), col("quantity").alias("units_returned")
    )
    sku_totals = drop_null_keys(merge_totals([sold, returned], ["sku"]), ["sku"])
    return (
        sku_totals.join(sku_groups.select("sku", "group_sku"), "sku", "left")
        .groupBy(coalesce("group_sku", "sku").alias("group_sku"))
        .agg(*[F.sum(name).alias(name) for name in sku_totals.drop("sku").columns])
        .withColumn("return_rate_pct", percent("units_returned", "units_sold"))
    )


def rank_by_order_value(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Join returns to their orders and rank them by order value within channel and marketplace."""
    refunds = returns.select(
        "channel", "id", "order_id", "ccy", cents("amount").alias("refund")
    )
    return with_rank(
        with_order_context(refunds, lines),
        ["channel", "market_place"],
        [desc_nulls_last("order_value"), "id"],
    )


def aggregate_refunds_by_order(
    returns: DataFrame, lines: DataFrame, min_events: int = 1
) -> DataFrame:
    """Roll up partial refunds per order and currency, and compare the total with the order value."""
    order_refunds = (
        drop_null_keys(returns, ["order_id"])
        .groupBy("order_id", "ccy")
        .agg(
            count("*").alias("refund_events"),
            (count("*") > 1).alias("repeated"),
            rounded_total("refund").alias("total_refunded"),
            F.max("return_date").alias("last_refund"),
        )
        .where(col("refund_events") >= min_events)
    )
    refunded_pct = percent("total_refunded", "order_value").alias("refunded_pct")
    return with_order_context(order_refunds, lines).select(
        *order_refunds.columns, "order_value", refunded_pct
    )
