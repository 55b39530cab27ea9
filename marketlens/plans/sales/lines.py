"""Order line filters, projections and order-level aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from marketlens.functions.channels import AMAZON, SOURCE_NAMES, channel_code, listing_id
from marketlens.functions.money import cents, money_total
from marketlens.functions.periods import Period
from marketlens.operators.filters import filter_by_period, filter_by_conditions
from marketlens.operators.joins import many_to_many_join, semi_join, lookup

COMPLETED_STATUS = "Completed"
CANCELLED_STATUS = "Cancelled"

ORDER_CONTEXT_COLUMNS = ("order_date", "ss_name", "market_place", "order_status")


def filter_by_channel(lines: DataFrame, channel: int) -> DataFrame:
    """Filter order lines to one channel, regardless of status."""
    return lines.where(col("source_name") == SOURCE_NAMES[channel])


def filter_completed(
    lines: DataFrame, channel: int | None = None, period: Period | None = None
) -> DataFrame:
    """Keep completed order lines, optionally filtered by channel and order date."""
    completed_lines = lines.where(col("order_status") == COMPLETED_STATUS)
    if channel is not None:
        completed_lines = filter_by_channel(completed_lines, channel)
    return (
        completed_lines
        if period is None
        else filter_by_period(completed_lines, "order_date", period)
    )


def fulfilment_type() -> Column:
    """Classify Amazon lines as ``FBA`` (shipped by Amazon) or ``FBM``; null for other channels."""
    is_amazon = col("source_name") == SOURCE_NAMES[AMAZON]
    return when(is_amazon, when(col("fba_sales"), "FBA").otherwise("FBM"))


def filter_by_scope(
    lines: DataFrame,
    source_name: str | None = None,
    store: str | None = None,
    owner: str | None = None,
    sku_containing: str | None = None,
    marketplaces: str | Sequence[str] | None = None,
    fulfilled_by: str | None = None,
) -> DataFrame:
    """Filter order lines by channel, store, owner, SKU substring, marketplace and fulfilment type.

    Store names repeat across channels and can be substrings of one another, so ``store`` is
    matched exactly and requires ``source_name``. Owner names are entered manually, so they are
    matched case-insensitively.
    """
    if store is not None and source_name is None:
        raise ValueError("a store name is ambiguous without its channel's source_name")
    filtered = filter_by_conditions(
        lines,
        equal={
            "source_name": source_name,
            "ss_name": store,
            "market_place": marketplaces,
        },
        equal_any_case={"user_name": owner},
        containing={"sku": sku_containing},
    )
    return (
        filtered
        if fulfilled_by is None
        else filtered.where(fulfilment_type() == fulfilled_by)
    )


def select_listing_sales(lines: DataFrame) -> DataFrame:
    """Select the listing key, ``revenue`` and ``order_lines`` (1) for channels with listings."""
    channel = channel_code("source_name")
    return lines.where(col("source_name").isin(*SOURCE_NAMES.values())).select(
        listing_id(channel).alias("ref_id"),
        channel.alias("which_channel"),
        "market_place",
        col("order_sub_source").alias("sub_source"),
        cents("order_total").alias("revenue"),
        lit(1).alias("order_lines"),
    )


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Compute each order's ``order_value``, ``first_ordered_at`` and first-line attributes."""
    first_line = min_by(struct(*ORDER_CONTEXT_COLUMNS), "order_item_info")
    return lines.groupBy("order_id").agg(
        money_total("order_total").alias("order_value"),
        F.min("order_date").alias("first_ordered_at"),
        *[first_line[name].alias(name) for name in ORDER_CONTEXT_COLUMNS],
    )


def with_order_context(
    df: DataFrame, lines: DataFrame, per_line: bool = False
) -> DataFrame:
    """Add the order's value, date, store, marketplace and status without duplicating rows.

    With ``per_line``, each row is instead joined to every line of its order. That output is for
    display only, since the fan-out would double-count amounts when summed.
    """
    if per_line:
        details = lines.select(
            "order_id", "order_item_info", "order_total", *ORDER_CONTEXT_COLUMNS
        )
        return many_to_many_join(df, details, ["order_id"], "left")
    orders = semi_join(aggregate_order_totals(lines), df, ["order_id"])
    return lookup(df, orders, ["order_id"]).select(
        *df.columns, "order_value", *ORDER_CONTEXT_COLUMNS
    )
