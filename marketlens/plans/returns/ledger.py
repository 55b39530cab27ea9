"""Join Amazon returns to their refund postings in the settlement ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from marketlens.functions.channels import AMAZON
from marketlens.functions.columns import is_true
from marketlens.functions.money import MONEY_TYPE, cents, currency_label, money_total
from marketlens.operators.joins import lookup, drop_null_keys
from marketlens.plans.sales.fees import AMAZON_REFUND_EVENT

RETURNED_ITEM_KEY = ["order_id", "item_id"]

# Charge categories are matched by charge_type prefix, as a batch suffix such as '|0' may follow.
CHARGE_PREFIXES = {
    "principal": "Principal",
    "tax": "Tax",
    "commission": "Commission",
    "refund_fee": "RefundCommission",
    "digital_services_fee": "DigitalServicesFee",
}


def filter_refund_postings(expenses: DataFrame) -> DataFrame:
    """Filter the ledger to Amazon refund postings that have an order id and an item id."""
    is_refund = (col("source") == AMAZON) & (col("event") == AMAZON_REFUND_EVENT)
    return drop_null_keys(expenses.where(is_refund), RETURNED_ITEM_KEY)


def build_refund_ledger(
    amazon_returns: DataFrame, expenses: DataFrame, keep_unposted: bool = True
) -> DataFrame:
    """Sum the signed amounts of each charge category per returned item and posting currency."""
    charges = {
        name: when(col("charge_type").startswith(prefix), col("amount"))
        for name, prefix in CHARGE_PREFIXES.items()
    }
    charges["net_total"] = col("amount")
    charge_totals = (
        filter_refund_postings(expenses)
        .groupBy(*RETURNED_ITEM_KEY, currency_label("currency").alias("ccy"))
        .agg(*[money_total(amount).alias(name) for name, amount in charges.items()])
    )
    returned_items = amazon_returns.groupBy(*RETURNED_ITEM_KEY).agg(
        count("*").alias("return_count")
    )
    return (
        returned_items.join(
            charge_totals, RETURNED_ITEM_KEY, "left" if keep_unposted else "inner"
        )
        .select(*RETURNED_ITEM_KEY, "ccy", "return_count", *charges)
        .fillna(0, list(charges))
        .withColumn(
            "refunded_to_buyer", (-(col("principal") + col("tax"))).cast(MONEY_TYPE)
        )
    )


def build_refund_detail(amazon_returns: DataFrame, expenses: DataFrame) -> DataFrame:
    """List each return with its costs, refund posting status and first posting date."""
    posting_stats = (
        filter_refund_postings(expenses)
        .groupBy(*RETURNED_ITEM_KEY)
        .agg(count("*").alias("postings"), F.min("date").alias("refund_posted_date"))
    )
    return lookup(amazon_returns, posting_stats, RETURNED_ITEM_KEY).select(
        "id",
        "request_date",
        "order_id",
        "sku",
        "asin",
        "currency",
        "reason",
        "status",
        "resolution",
        "qty",
        cents("refunded_amount").alias("refunded_amount"),
        cents("label_cost").alias("label_cost"),
        is_true(col("postings") > 0).alias("refund_posted"),
        "refund_posted_date",
        "comments",
    )
