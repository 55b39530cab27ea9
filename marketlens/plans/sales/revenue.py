"""Sales aggregations. Revenue is the sum of ``order_total``, never price times quantity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lower,
    trunc,
    when,
    xxhash64,
)

from marketlens.functions.channels import channel_code, listing_id
from marketlens.functions.columns import ColumnOrName, alias_all
from marketlens.functions.measures import total
from marketlens.functions.money import money_total
from marketlens.functions.periods import Period
from marketlens.functions.text import normalize_text, non_empty
from marketlens.operators.aggregates import aggregate_grouping_sets, compare_periods
from marketlens.operators.joins import drop_null_keys
from marketlens.plans.sales.lines import fulfilment_type

# 2 ** 14 buckets per HyperLogLog sketch: about 8 KB, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def summarize_sales(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate revenue, units and line count by the ``by`` columns.

    ``by`` accepts any order line column or the derived ``product``, ``fulfilment`` and ``owner``.
    ``product`` is the listing id, or the SKU on channels without listings. Order lines have no
    currency column, so ``by`` must include ``market_place``.
    """
    if "market_place" not in by:
        raise ValueError(
            "group by market_place too, or different currencies are added up"
        )
    derived_columns = {
        "product": listing_id(channel_code("source_name"), default=col("sku")),
        "fulfilment": fulfilment_type(),
        "owner": lower("user_name"),
    }
    return (
        lines.withColumns(derived_columns)
        .groupBy(*by)
        .agg(
            money_total("order_total").alias("revenue"),
            total("quantity").alias("units"),
            count("*").alias("order_lines"),
        )
    )


def compute_owner_trend(lines: DataFrame, run_date: date) -> DataFrame:
    """Compare revenue month over month per owner and store, for last month and month to date.

    Month to date is compared with the same days of the previous month, not the full month.
    """
    last_month = Period.last_completed("month", run_date)
    month_to_date = Period.to_date("month", run_date)
    prior_month_to_date = Period.days_from(
        last_month.start, min(month_to_date.days, last_month.days)
    )
    return compare_periods(
        lines.withColumns({"owner": lower("user_name"), "revenue": col("order_total")}),
        keys=["owner", "source_name", "ss_name", "market_place"],
        day="order_date",
        amount="revenue",
        comparisons={
            "last_month": (last_month, last_month.months_earlier(1)),
            "month_to_date": (month_to_date, prior_month_to_date),
        },
    )


def estimate_reach(lines: DataFrame, shipping: DataFrame) -> DataFrame:
    """Estimate distinct orders, SKUs and buyers per channel, monthly and overall (null month).

    Monthly HyperLogLog sketches are merged for the overall estimate, which avoids shuffling the
    distinct values.
    """
    buyer_hash = _hash_for_sketch(non_empty(normalize_text("customer_email")))
    sketches = {
        "order_count": hll_sketch_agg(_hash_for_sketch("order_id"), SKETCH_PRECISION),
        "sku_count": hll_sketch_agg(_hash_for_sketch("sku"), SKETCH_PRECISION),
        "buyer_count": hll_sketch_agg("buyer", SKETCH_PRECISION),
    }
    monthly_sketches = (
        drop_null_keys(lines, ["order_date"])
        .join(
            shipping.select("order_id", buyer_hash.alias("buyer")), "order_id", "left"
        )
        .groupBy("source_name", trunc("order_date", "month").alias("month"))
        .agg(count("*").alias("order_lines"), *alias_all(sketches))
    )
    estimates = {name: hll_sketch_estimate(hll_union_agg(name)) for name in sketches}
    grouping_sets = {"month": ["source_name", "month"], "overall": ["source_name"]}
    measures = {"order_lines": F.sum("order_lines"), **estimates}
    return aggregate_grouping_sets(monthly_sketches, grouping_sets, measures).drop(
        "level"
    )


def _hash_for_sketch(column: ColumnOrName) -> Column:
    """Hash non-null values to 8 bytes, to reduce shuffle size and as sketches skip empty strings."""
    return when(isnotnull(column), xxhash64(column))
