"""Sales channel codes and the columns that identify a listing on each channel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from marketlens.functions.columns import ColumnOrName, recode

# Channel codes. The advertising tables reuse Shopify's code for Google Ads.
AMAZON = 1
EBAY = 2
SHOPIFY = 3
GOOGLE_ADS = SHOPIFY

# Channel names as they appear on order lines.
SOURCE_NAMES = {AMAZON: "AMAZON", EBAY: "EBAY", SHOPIFY: "SHOPIFY"}

# The order line column that holds the listing id for each channel.
LISTING_ID_COLUMNS = {AMAZON: "asin", EBAY: "item_id", SHOPIFY: "product_id"}

# Composite key: listing ids are not unique across marketplaces and stores.
LISTING_KEY = ("ref_id", "which_channel", "market_place", "sub_source")


def channel_code(source_name: ColumnOrName) -> Column:
    """Map a source name to its channel code, or to null for channels without listings."""
    return recode(source_name, {name: code for code, name in SOURCE_NAMES.items()})


def listing_id(channel: ColumnOrName, default: Column | None = None) -> Column:
    """Return an order line's listing id from the id column for its channel code."""
    columns = {code: col(name) for code, name in LISTING_ID_COLUMNS.items()}
    return recode(channel, columns, default)
