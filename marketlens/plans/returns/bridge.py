"""Map eBay returns, which have no SKU, to the SKUs on their order lines.

The join key is the order id plus the eBay item id. Joining on the order id alone would attribute
a return to every product in the order and count its refund once per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlens.operators.allocation import attribute_to_first_target
from marketlens.operators.joins import semi_join
from marketlens.session import materialize

ORDER_ITEM_KEY = ("order_id", "listing_id")

# Placeholder SKU for returns that can't be attributed to a SKU through an order line.
UNATTRIBUTED_SKU = "(UNATTRIBUTED — no matching order line)"


def select_sold_skus(lines: DataFrame) -> DataFrame:
    """Select the join keys and ``sku`` from order lines, regardless of status."""
    return lines.select("order_id", col("item_id").alias("listing_id"), "sku")


def get_returned_lines(lines: DataFrame, ebay_returns: DataFrame) -> DataFrame:
    """Return the distinct join keys and SKUs of the returned order lines, materialised for reuse."""
    returned_items = ebay_returns.select("order_id", col("listing_id").alias("item_id"))
    keys = returned_items.columns
    return materialize(
        semi_join(lines.select(*keys, "sku"), returned_items, keys).distinct()
    )


def with_first_sku(ebay_returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the minimum ``sku`` sold under each return's order item, or null if there is none."""
    return attribute_to_first_target(
        ebay_returns, select_sold_skus(lines), ORDER_ITEM_KEY, "sku"
    )
