"""Bulk message lookup driven by a request table of any size.

A request has a ``key_type`` and a string ``key``: "id" with a message's ``<source>:<id>``, "order"
with an Amazon or Shopify order id, or "asin" with an ASIN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    when,
)

from marketlens.functions.channels import AMAZON, SHOPIFY
from marketlens.operators.joins import semi_join
from marketlens.operators.ranking import with_rank
from marketlens.plans.messages.inbox import choose_by_channel

REQUEST_KEY = ["key_type", "key"]


def message_key() -> Column:
    """Build a message's ``<source>:<id>`` lookup key, since ids are not unique across channels."""
    return concat_ws(":", "source", "id")


def lookup_requested_messages(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per requested message and matching key type, with its ``position``.

    Messages are ranked oldest first for an order, so they read as a conversation, and newest
    first for an ASIN. Only ids and timestamps are sorted; the text columns are joined back later.
    """
    source = col("source")
    keys_by_type = {
        "id": message_key(),
        "order": when(source.isin(AMAZON, SHOPIFY), col("order_id")),
        "asin": when(source == AMAZON, col("asin")),
    }
    key_map = map_from_arrays(lit(list(keys_by_type)), array(*keys_by_type.values()))
    key_index = messages.select(
        source, "id", "date", explode(key_map).alias(*REQUEST_KEY)
    )

    is_descending = col("key_type") == "asin"
    sort_columns = [col("date"), col("id")]
    order_by = [
        when(~is_descending, column).asc_nulls_last() for column in sort_columns
    ]
    order_by += [column.desc_nulls_first() for column in sort_columns]
    ranked = with_rank(
        semi_join(key_index, requests, REQUEST_KEY), [*REQUEST_KEY, "source"], order_by
    )
    return messages.join(ranked.drop("date"), ["source", "id"]).select(
        "key_type",
        "source",
        "id",
        col("rank").alias("position"),
        choose_by_channel("sender_id", "from_msg").alias("sender"),
        col("date").alias("received_at"),
        "order_id",
        "asin",
        "ss_name",
        "subject",
        "message_type",
        "message_content",
    )
