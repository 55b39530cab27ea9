"""Shipments. The table has one row per order, so joining it to order lines causes no fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from marketlens.functions.columns import is_true
from marketlens.functions.money import currency_label, money_total
from marketlens.operators.joins import semi_join

SHIPMENT_COLUMNS = (
    "customer_first_name",
    "customer_last_name",
    "carrier_name",
    "tracking_number",
    "shipment_status",
    "shipping_city",
    "shipping_country",
)


def with_shipping(
    lines: DataFrame, shipping: DataFrame, required: bool = False
) -> DataFrame:
    """Add customer, carrier, tracking and destination; ``required`` drops unmatched lines."""
    shipments = shipping.select(
        "order_id", lit(True).alias("shipped"), *SHIPMENT_COLUMNS
    )
    return lines.join(shipments, "order_id", "inner" if required else "left").select(
        *lines.columns, is_true(col("shipped")).alias("has_shipping"), *SHIPMENT_COLUMNS
    )


def compute_shipping_cost(
    lines: DataFrame, shipping: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum carrier charges by currency and ``by``, counting each order in ``lines`` once."""
    return (
        semi_join(shipping, lines, ["order_id"])
        .groupBy(currency_label("carrier_charge_currency").alias("ccy"), *by)
        .agg(
            count("*").alias("order_count"),
            count_if(col("carrier_charge").isNull()).alias("uncosted_orders"),
            money_total("carrier_charge").alias("total_charge"),
        )
    )
