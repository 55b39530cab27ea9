"""Support inboxes: filter customer messages, build reply queues and decode message content.

Amazon and Shopify messages arrive by email. eBay messages come from its API and use separate
columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    max_by,
    struct,
    when,
)

from marketlens.functions.channels import AMAZON, EBAY, SHOPIFY
from marketlens.functions.columns import ColumnOrName, any_of, as_column, is_true
from marketlens.functions.json_text import json_string, json_string_array
from marketlens.functions.text import normalize_text
from marketlens.operators.joins import anti_join, semi_join, union_all, drop_null_keys
from marketlens.operators.ranking import asc_nulls_last, top_k, with_rank

# Codes in eBay's message columns.
EBAY_INBOX = 0
EBAY_SENT = 1
EBAY_UNREAD = 2
EBAY_BODY_PENDING = 0
EBAY_SYSTEM_SENDER = "eBay"


@dataclass(frozen=True)
class SenderExclusions:
    """Non-customer senders to exclude from the email inboxes. All values must be lower case."""

    addresses: Sequence[str] = ("notices@platform.example",)
    names: Sequence[str] = ("platform notices",)
    mailbox_prefixes: Sequence[str] = ("admin@", "help@")


DEFAULT_EXCLUSIONS = SenderExclusions()


def choose_by_channel(ebay_value: ColumnOrName, email_value: ColumnOrName) -> Column:
    """Return ``ebay_value`` for eBay messages and ``email_value`` otherwise."""
    return when(col("source") == EBAY, as_column(ebay_value)).otherwise(
        as_column(email_value)
    )


def message_time() -> Column:
    """Return the timestamp used to order messages in a thread or queue."""
    return choose_by_channel(coalesce("response_date", "date"), "date")


def reporting_date() -> Column:
    """Return the date under which a message is counted in reports."""
    return choose_by_channel("response_date", "date").cast("date")


def is_unresolved() -> Column:
    """Return whether a message is still unresolved, based on its channel's status column."""
    return choose_by_channel("reply_status", "is_resolved") == 0


def decode_text(text: ColumnOrName) -> Column:
    """Decode a subject or body to plain text, since eBay delivers most as JSON strings."""
    return coalesce(when(col("source") == EBAY, json_string(text)), as_column(text))


def filter_customer_messages(
    messages: DataFrame,
    listings: DataFrame,
    exclusions: SenderExclusions = DEFAULT_EXCLUSIONS,
) -> DataFrame:
    """Filter out messages sent by platforms, mail systems and the stores themselves.

    Store mailboxes and eBay accounts are derived from the data, so adding a store needs no
    code change.
    """
    source, sender = col("source"), col("sender")
    with_sender = messages.withColumn(
        "sender", choose_by_channel("sender_id", normalize_text("from_msg"))
    )

    is_automated = sender.isin(*exclusions.addresses) | normalize_text(
        "from_name"
    ).isin(*exclusions.names)
    non_automated = with_sender.where(~is_true(is_automated))
    store_mailboxes = (
        messages.where(source == SHOPIFY)
        .select(normalize_text("to_msg").alias("sender"))
        .where(
            any_of(sender.startswith(prefix) for prefix in exclusions.mailbox_prefixes)
        )
        .distinct()
    )

    ebay_stores = (
        listings.where(col("which_channel") == EBAY)
        .select("sub_source", col("sub_source").cast("string").alias("sender"))
        .distinct()
    )
    ebay_messages = semi_join(
        with_sender.where(_is_from_ebay_member()), ebay_stores, ["sub_source"]
    )

    return union_all(
        [
            non_automated.where(source == AMAZON),
            anti_join(ebay_messages, ebay_stores, ["sender"]),
            anti_join(
                non_automated.where(source == SHOPIFY), store_mailboxes, ["sender"]
            ),
        ]
    ).select(*messages.columns)


def compute_message_volume(messages: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count total and unresolved messages per channel, ``message_date`` and ``group_by`` columns."""
    return (
        drop_null_keys(
            messages.withColumn("message_date", reporting_date()), ["message_date"]
        )
        .groupBy("source", "message_date", *group_by)
        .agg(
            count("*").alias("message_count"),
            count_if(is_unresolved()).alias("unresolved_count"),
        )
    )


def filter_awaiting_reply(messages: DataFrame) -> DataFrame:
    """Return unresolved incoming messages that require a reply."""
    in_ebay_inbox = _is_from_ebay_member() & (col("folder_id") == EBAY_INBOX)
    is_incoming = col("source").isin(AMAZON, SHOPIFY) | in_ebay_inbox
    return messages.where((col("no_reply") == 0) & is_incoming & is_unresolved())


def filter_unread_or_incomplete(messages: DataFrame) -> DataFrame:
    """Return eBay messages that are unread in the inbox or whose body hasn't been fetched yet."""
    is_unread_in_inbox = _is_unread() & (col("folder_id") == EBAY_INBOX)
    needs_body_fetch = _is_body_pending() & col("ext_message_id").isNotNull()
    return messages.where(
        (col("source") == EBAY) & (is_unread_in_inbox | needs_body_fetch)
    )


def build_queue(messages: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Assign each message a queue ``position`` within its partition, oldest first."""
    entries = messages.select(
        "source",
        "id",
        "ss_name",
        choose_by_channel("sender_id", "from_msg").alias("sender"),
        message_time().alias("waiting_since"),
        _is_unread().alias("unread"),
        _is_body_pending().alias("body_pending"),
    )
    ranked = with_rank(
        entries, partition_by, asc_nulls_last("waiting_since", "id"), "position"
    )
    return ranked.select(
        "source", "id", "position", *entries.drop("source", "id").columns
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode ``subject`` and ``body``, and parse Shopify attachments into an array of links."""
    attachments = when(col("source") == SHOPIFY, col("attachments"))
    return messages.withColumn("links", json_string_array(attachments)).select(
        "source",
        "id",
        decode_text("subject").alias("subject"),
        decode_text("message_content").alias("body"),
        coalesce("links", array()).alias("attachment_links"),
        (attachments.isNotNull() & col("links").isNull()).alias("bad_attachments"),
    )


def count_tags(messages: DataFrame) -> DataFrame:
    """Count messages per channel and tag, with the latest message's time, key and tag phrase."""
    # The id is stored as a double, so casting directly to string would give scientific notation.
    external_id = col("ext_message_id")
    integer_id = coalesce(
        external_id.try_cast("bigint"), external_id.try_cast("decimal(38,0)")
    )
    keyed_messages = messages.withColumn(
        "key", choose_by_channel(integer_id.cast("string"), "message_id")
    )
    latest = max_by(struct("date", "key", "tag_phrase"), struct("date", "id"))
    return (
        drop_null_keys(keyed_messages, ["tag_name", "key"])
        .groupBy("source", "tag_name")
        .agg(
            count("*").alias("message_count"),
            latest["date"].alias("latest_at"),
            latest["key"].alias("latest_key"),
            latest["tag_phrase"].alias("latest_phrase"),
        )
    )


def get_latest_tag_samples(messages: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` latest messages per channel and tag, decoding only those rows."""
    partition_by = ["source", "tag_name"]
    newest_first = [desc_nulls_last("date"), desc("id")]
    return top_k(
        drop_null_keys(messages, ["tag_name"]), partition_by, newest_first, k
    ).select(
        *partition_by,
        "rank",
        "id",
        col("date").alias("received_at"),
        "tag_phrase",
        decode_text("message_content").alias("body"),
    )


def _is_from_ebay_member() -> Column:
    is_member_sender = col("sender_id") != EBAY_SYSTEM_SENDER
    return (
        (col("source") == EBAY) & col("ext_message_id").isNotNull() & is_member_sender
    )


def _is_unread() -> Column:
    return is_true((col("source") == EBAY) & (col("read_status") == EBAY_UNREAD))


def _is_body_pending() -> Column:
    return is_true(
        (col("source") == EBAY) & (col("msg_sync_status") == EBAY_BODY_PENDING)
    )
