"""Group messages into threads and join them to their orders and listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    sort_array,
    struct,
    when,
)

from marketlens.functions.channels import AMAZON, EBAY, SHOPIFY
from marketlens.functions.columns import recode
from marketlens.functions.text import non_empty
from marketlens.operators.joins import (
    many_to_many_join,
    join_null_safe,
    semi_join,
    lookup,
    drop_null_keys,
)
from marketlens.operators.ranking import top_k, with_rank
from marketlens.plans.listings.catalogue import get_valid_listings
from marketlens.plans.messages.inbox import EBAY_SENT, message_time
from marketlens.plans.sales.lines import aggregate_order_totals
from marketlens.session import materialize

THREAD_KEY = ["source", "party", "order_id", "ref_id", "subject"]

# eBay threads never close and can grow without bound, so only the latest messages are listed.
EBAY_THREAD_LENGTH = 12


def assign_threads(messages: DataFrame) -> DataFrame:
    """Return the thread key, ``id`` and ``sent_at`` of each message.

    Amazon threads are keyed by sender, order, ASIN and subject. eBay threads are keyed by buyer
    and item, and include both sent and received messages. Shopify threads are keyed by order, so
    Shopify messages without an order are dropped.
    """
    source = col("source")
    order_id = col("order_id")
    buyer = recode("folder_id", {EBAY_SENT: col("receiver_id")}, col("sender_id"))
    has_thread = source.isin(AMAZON, EBAY) | (
        (source == SHOPIFY) & order_id.isNotNull()
    )
    return messages.where(has_thread).select(
        "source",
        recode(source, {AMAZON: col("from_msg"), EBAY: buyer}).alias("party"),
        _referenced_order_id(),
        _listing_id(),
        when(source == AMAZON, col("subject")).alias("subject"),
        "id",
        message_time().alias("sent_at"),
    )


def compute_thread_positions(messages: DataFrame) -> DataFrame:
    """Return one row per message with its ``position`` in its thread, for threads of any size."""
    return with_rank(
        assign_threads(messages), THREAD_KEY, ["sent_at", "id"], "position"
    )


def summarize_threads(messages: DataFrame) -> DataFrame:
    """Return each thread's message count, first and last timestamps and ordered ``message_ids``.

    The array must fit in a single task's memory, so only timestamps and ids are collected, and
    eBay threads are truncated before the shuffle. :func:`compute_thread_positions` has no such
    limit.
    """
    threaded = assign_threads(messages)
    is_ebay = col("source") == EBAY
    thread_stats = [
        count("*").alias("message_count"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    ]
    ids = sort_array(collect_list(struct("sent_at", "id")))["id"].alias("message_ids")

    ebay = threaded.where(is_ebay)
    latest = top_k(
        ebay, THREAD_KEY, [desc_nulls_last("sent_at"), desc("id")], EBAY_THREAD_LENGTH
    )
    ebay_threads = join_null_safe(
        ebay.groupBy(THREAD_KEY).agg(*thread_stats),
        latest.groupBy(THREAD_KEY).agg(ids),
        THREAD_KEY,
    )
    return (
        threaded.where(~is_ebay)
        .groupBy(THREAD_KEY)
        .agg(*thread_stats, ids)
        .unionByName(ebay_threads)
    )


def join_order_context(
    messages: DataFrame, lines: DataFrame, shipping: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return one row per message and related order, with order date, value and listing title.

    eBay messages have no order id, so they are joined to every order in which the sender bought
    the item. A message with no matching order is kept as a single row.
    """
    refs = messages.select(
        "source", "id", _referenced_order_id(), "sender_id", _listing_id()
    )
    is_ebay = col("source") == EBAY
    purchase_keys = ["sender_id", "ref_id"]
    purchases = (
        drop_null_keys(lines, ["item_id"])
        .select("order_id", col("item_id").alias("ref_id"))
        .distinct()
        .join(
            shipping.select("order_id", col("ebay_buyer_id").alias("sender_id")),
            "order_id",
        )
    )
    ebay_links = many_to_many_join(
        refs.where(is_ebay).drop("order_id"), purchases, purchase_keys, "left"
    )
    links = materialize(refs.where(~is_ebay).unionByName(ebay_links).drop("sender_id"))

    orders = semi_join(aggregate_order_totals(lines), links, ["order_id"])
    titles = (
        get_valid_listings(listings)
        .groupBy(col("which_channel").alias("source"), "ref_id")
        .agg(F.min(non_empty("title")).alias("listing_title"))
    )
    return lookup(
        lookup(links, orders, ["order_id"]), titles, ["source", "ref_id"]
    ).select(
        "source",
        "id",
        when(col("order_value").isNotNull(), col("order_id")).alias("order_id"),
        col("first_ordered_at").alias("order_date"),
        "order_value",
        "listing_title",
    )


def _referenced_order_id() -> Column:
    return when(col("source").isin(AMAZON, SHOPIFY), col("order_id")).alias("order_id")


def _listing_id() -> Column:
    return recode("source", {AMAZON: col("asin"), EBAY: col("item_id")}).alias("ref_id")
