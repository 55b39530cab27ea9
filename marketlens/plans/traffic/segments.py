"""Segment listings by comparing each funnel metric with the category median.

Each month has two periods, days 1-14 and 15-28, so that all periods have the same length.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_add,
    dayofmonth,
    desc,
    floor,
    lag,
    lower,
    trunc,
    when,
)

from marketlens.functions.channels import AMAZON, EBAY, LISTING_KEY
from marketlens.functions.columns import ColumnOrName, recode
from marketlens.functions.measures import total
from marketlens.functions.money import cents_or_zero, rounded_total
from marketlens.functions.periods import Period, add_months
from marketlens.operators.aggregates import compute_exact_medians
from marketlens.operators.filters import filter_by_period
from marketlens.operators.joins import (
    join_null_safe,
    lookup,
    merge_totals,
    drop_null_keys,
)
from marketlens.plans.sales.lines import filter_completed, select_listing_sales
from marketlens.session import materialize

PERIOD_DAYS = 14
FUNNEL_STEPS = ("impressions", "clicks", "conversions")

# Business name for each high (H) / low (L) pattern of impressions, clicks and conversions.
SEGMENT_NAMES = {
    "HHH": "Champions",
    "HHL": "Leaky Buckets",
    "HLH": "Wallflowers",
    "LHH": "Hidden Gems",
    "LLH": "Niche Winners",
    "LLL": "Dead Horses",
}
UNCLASSIFIED = "Unclassified"


def period_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the period containing a date, or null for days 29-31."""
    period_index = floor((dayofmonth(date_col) - 1) / PERIOD_DAYS).cast("int")
    return when(
        period_index < 2, date_add(trunc(date_col, "month"), period_index * PERIOD_DAYS)
    )


def get_last_complete_period(run_date: date) -> Period:
    """Return the latest period whose last day is before the run date."""
    month_start = run_date.replace(day=1)
    start_dates = (
        month_start.replace(day=15),
        month_start,
        add_months(month_start, -1).replace(day=15),
    )
    periods = (Period.days_from(start, PERIOD_DAYS) for start in start_dates)
    return next(period for period in periods if period.end <= run_date)


def segment_listings(traffic: DataFrame) -> DataFrame:
    """Return metrics, ``segment`` and ``segment_name`` per period for Amazon and eBay listings.

    A metric is high only if it is strictly above the category median for that period.
    """
    group_cols = ["period_start", "category_name"]
    metrics = materialize(
        _with_period_start(traffic)
        .groupBy("period_start", *LISTING_KEY)
        .agg(
            F.min("category_name").alias("category_name"),
            F.min(lower("user_name")).alias("owner"),
            total("impression").alias("impressions"),
            total("click").alias("clicks"),
            total("conversion").cast("decimal(18,2)").alias("conversions"),
        )
    )
    high_low_flags = [
        when(col(step) > col(f"median_{step}"), "H").otherwise("L")
        for step in FUNNEL_STEPS
    ]
    medians = materialize(compute_exact_medians(metrics, group_cols, FUNNEL_STEPS))
    return (
        join_null_safe(metrics, medians, group_cols)
        .select(*metrics.columns, concat(*high_low_flags).alias("segment"))
        .withColumn("segment_name", recode("segment", SEGMENT_NAMES, UNCLASSIFIED))
    )


def get_latest_period_starts(traffic: DataFrame, num_periods: int) -> list[date]:
    """Return the start dates of the last ``num_periods`` periods with traffic, newest first.

    The dates are collected to the driver so that later scans can use them to prune older data.
    If there is no traffic, every period is empty, so a placeholder date is returned.
    """
    period_starts = _with_period_start(traffic).select("period_start").distinct()
    latest_rows = period_starts.orderBy(desc("period_start")).take(num_periods)
    return [start for (start,) in latest_rows] or [date(1970, 1, 1)]


def get_latest_segments(traffic: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return each listing's latest-period segment, with its sales and ``previous_segment_name``."""
    start_dates = get_latest_period_starts(traffic, 2)
    latest_period = Period.days_from(start_dates[0], PERIOD_DAYS)
    previous_segment = lag("segment_name").over(
        Window.partitionBy(*LISTING_KEY).orderBy("period_start")
    )
    sales = merge_totals(
        [select_listing_sales(filter_completed(order_lines, period=latest_period))],
        LISTING_KEY,
    )
    return (
        segment_listings(filter_by_period(traffic, "date", Period(start_dates[-1])))
        .withColumn("previous_segment_name", previous_segment)
        .where(latest_period.contains("period_start"))
        .join(sales, list(LISTING_KEY), "left")
        .fillna(0, ["revenue", "order_lines"])
    )


def count_listings_by_segment(
    segments: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count listings by period, ``group_cols`` and segment."""
    return segments.groupBy("period_start", *group_cols, "segment_name").agg(
        count("*").alias("listing_count")
    )


def summarize_segments(
    latest_segments: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the output of :func:`get_latest_segments` by period, ``group_cols`` and segment.

    Returns the listing count, the number of listings that moved in from another segment, and sales.
    """
    return latest_segments.groupBy("period_start", *group_cols, "segment_name").agg(
        count("*").alias("listing_count"),
        count_if(col("previous_segment_name") != col("segment_name")).alias("moved_in"),
        F.sum("order_lines").alias("order_lines"),
        rounded_total("revenue").alias("revenue"),
    )


def with_stock_and_ads(
    listings: DataFrame, listing_stock: DataFrame, product_ads: DataFrame
) -> DataFrame:
    """Add ``sku_count``, ``stock`` and, for Amazon only, ``ad_spend`` and ``ad_sales``.

    ``listing_stock`` has one row per listing ID and channel. ``product_ads`` has one row per
    advertised product.
    """
    amount_cols = ["ad_spend", "ad_sales"]
    ad_metrics = product_ads.select(
        "ref_id", "source", "marketplace", "sub_source_id", "spend", "sales"
    )
    ad_totals = merge_totals([ad_metrics.toDF(*LISTING_KEY, *amount_cols)], LISTING_KEY)
    is_amazon = col("which_channel") == AMAZON
    listings_with_stock = lookup(
        listings, listing_stock, ["ref_id", "which_channel"]
    ).fillna(0, "sku_count")
    return listings_with_stock.join(ad_totals, list(LISTING_KEY), "left").select(
        *listings.columns,
        "sku_count",
        "stock",
        *[
            when(is_amazon, cents_or_zero(col_name)).alias(col_name)
            for col_name in amount_cols
        ],
    )


def _with_period_start(traffic: DataFrame) -> DataFrame:
    valid_traffic = drop_null_keys(traffic, ["date", *LISTING_KEY]).where(
        col("which_channel").isin(AMAZON, EBAY)
    )
    return drop_null_keys(
        valid_traffic.withColumn("period_start", period_start("date")), ["period_start"]
    )
