"""Normalise returns from all channels to a common schema.

Each ``normalize_*`` function keeps its source table's columns and adds:

* ``channel``, ``return_date``, and ``listing_id`` in the format used on order lines;
* ``raw_reason`` as stored and ``reason`` as reported;
* ``currency`` as stored and ``ccy`` as reported, which is never null;
* ``amount`` as stored and ``refund`` rounded to cents, which is 0 where the amount is missing;
* ``quantity``, which may be fractional on eBay.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketlens.functions.channels import SHOPIFY
from marketlens.functions.columns import ColumnOrName
from marketlens.functions.measures import as_exact_decimal
from marketlens.functions.money import cents_or_zero, currency_label
from marketlens.functions.periods import ONE_DAY, Period
from marketlens.functions.text import strip_prefix
from marketlens.operators.filters import filter_by_period
from marketlens.operators.joins import union_all
from marketlens.sources.tables import Tables

REPORT_MONTHS = 3

# Amazon sends the same reason codes with and without this prefix.
AMAZON_REASON_PREFIX = "CR-"

COMMON_COLUMNS = (
    "channel",
    "id",
    "return_date",
    "order_id",
    "listing_id",
    "market_place",
    "sub_source",
    "raw_reason",
    "reason",
    "currency",
    "ccy",
    "amount",
    "refund",
    "quantity",
)


def base_reason(reason: ColumnOrName) -> Column:
    """Return the canonical Amazon reason code by stripping its optional prefix."""
    return strip_prefix(reason, AMAZON_REASON_PREFIX)


def normalize_amazon(amazon_returns: DataFrame) -> DataFrame:
    """Normalise Amazon returns to the common schema."""
    return _apply_common_schema(
        amazon_returns,
        channel=lit("amazon"),
        return_date=col("request_date"),
        listing_id=col("asin"),
        raw_reason=col("reason"),
        reason=base_reason("reason"),
        currency=col("currency"),
        amount=col("refunded_amount"),
        quantity=col("qty"),
    )


def filter_current_ebay_rows(ebay_returns: DataFrame) -> DataFrame:
    """Drop eBay history rows, which duplicate the refund amount and outnumber current rows."""
    return ebay_returns.where(col("res_his_order") == 0)


def normalize_ebay(ebay_returns: DataFrame) -> DataFrame:
    """Normalise current eBay returns to the common schema, using the seller's refund amount."""
    return _apply_common_schema(
        filter_current_ebay_rows(ebay_returns),
        channel=lit("ebay"),
        return_date=col("request_date").cast("date"),
        listing_id=col("item_id").cast("string"),
        raw_reason=col("reason"),
        currency=col("seller_currency"),
        amount=col("seller_refund_amount"),
        quantity=as_exact_decimal("return_qty"),
    )


def normalize_shopify(order_expenses: DataFrame) -> DataFrame:
    """Normalise non-test Shopify refunds, which have no product, marketplace, reason or quantity."""
    is_refund = (
        (col("source") == SHOPIFY) & (col("type") == "refund") & (col("test") == 0)
    )
    null_string = lit(None).cast("string")
    return _apply_common_schema(
        order_expenses.where(is_refund),
        channel=lit("shopify"),
        return_date=col("date"),
        listing_id=null_string,
        market_place=null_string,
        raw_reason=null_string,
        reason=null_string,
        currency=col("currency"),
        amount=F.abs("amount"),
        quantity=lit(0),
    )


def union_channels(*channel_returns: DataFrame) -> DataFrame:
    """Union the normalised returns of several channels, keeping only the common columns."""
    return union_all(returns.select(*COMMON_COLUMNS) for returns in channel_returns)


def load_all_returns(tables: Tables) -> DataFrame:
    """Load all Amazon, eBay and Shopify returns in the common schema."""
    return union_channels(
        normalize_amazon(tables.amazon_returns),
        normalize_ebay(tables.ebay_returns),
        normalize_shopify(tables.order_expenses),
    )


def get_report_window(run_date: date) -> Period:
    """Return the report window: a three-calendar-month lookback with no upper bound."""
    return Period.lookback(run_date, months=REPORT_MONTHS)


def recent_amazon(tables: Tables, run_date: date) -> DataFrame:
    """Load the normalised Amazon returns in the report window."""
    return normalize_amazon(
        filter_by_period(
            tables.amazon_returns, "request_date", get_report_window(run_date)
        )
    )


def recent_ebay(tables: Tables, run_date: date) -> DataFrame:
    """Load the normalised eBay returns in the report window."""
    return normalize_ebay(
        filter_by_period(
            tables.ebay_returns, "request_date", get_report_window(run_date)
        )
    )


def get_tables_as_of(tables: Tables, as_of: date) -> Tables:
    """Exclude Amazon and eBay returns loaded after ``as_of``, to reproduce a past run."""
    was_loaded = col("created_at").isNull() | (col("created_at") < lit(as_of + ONE_DAY))
    return tables.replacing(
        amazon_returns=tables.amazon_returns.where(was_loaded),
        ebay_returns=tables.ebay_returns.where(was_loaded),
    )


def _apply_common_schema(returns: DataFrame, **columns: Column) -> DataFrame:
    ccy = currency_label(columns["currency"])
    refund = cents_or_zero(columns["amount"])
    return returns.withColumns({**columns, "ccy": ccy, "refund": refund})
