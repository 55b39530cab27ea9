"""Named queries on customer support."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last

from marketlens.functions.channels import AMAZON, EBAY, SHOPIFY
from marketlens.functions.periods import Period
from marketlens.operators.filters import (
    filter_by_period,
    lookup_records,
    filter_by_conditions,
    search_text,
)
from marketlens.operators.joins import union_with_label
from marketlens.plans.messages import causes, inbox, threads, tool_log
from marketlens.plans.messages.inbox import DEFAULT_EXCLUSIONS, SenderExclusions
from marketlens.plans.messages.requests import message_key, lookup_requested_messages
from marketlens.plans.returns.mismatch import AMAZON_NAD_REASON
from marketlens.plans.returns.normalize import recent_amazon
from marketlens.plans.sales.lines import CANCELLED_STATUS
from marketlens.session import materialize, new_scratch_path
from marketlens.settings import DEFAULT_RUN_DATE
from marketlens.sources.tables import Tables


def customer_message_volume(
    spark: SparkSession,
    data_dir: str,
    exclusions: SenderExclusions = DEFAULT_EXCLUSIONS,
) -> DataFrame:
    """Count daily customer messages per channel, store and message type."""
    tables = Tables(spark, data_dir)
    messages = inbox.filter_customer_messages(
        tables.support_messages, tables.listing_data, exclusions
    )
    return inbox.compute_message_volume(messages, ["ss_name", "message_type"])


def reply_queue(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rank the messages awaiting a reply per channel, oldest first."""
    messages = filter_by_conditions(
        Tables(spark, data_dir).support_messages, equal={"ss_name": store}
    )
    return inbox.build_queue(inbox.filter_awaiting_reply(messages), ["source"])


def ebay_inbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each eBay store's messages that are unread or missing their body, oldest first."""
    messages = inbox.filter_unread_or_incomplete(
        Tables(spark, data_dir).support_messages
    )
    return inbox.build_queue(messages, ["ss_name"]).drop("source")


def message_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the threads of all channels, each with its span and ordered messages."""
    return threads.summarize_threads(Tables(spark, data_dir).support_messages)


def message_thread_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with its thread and its position in that thread."""
    return threads.compute_thread_positions(Tables(spark, data_dir).support_messages)


def message_order_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to the orders and listing it refers to."""
    tables = Tables(spark, data_dir)
    return threads.join_order_context(
        tables.support_messages,
        tables.order_transaction,
        tables.order_shipping_billing_detail,
        tables.listing_data,
    )


def returned_order_messages(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find all messages about Amazon orders returned in the last three months, newest first."""
    tables = Tables(spark, data_dir)
    detail_columns = [
        "asin",
        "subject",
        "message_type",
        "is_resolved",
        "message_content",
    ]
    messages = tables.support_messages.where(col("source") == AMAZON).select(
        "id", "order_id", col("date").alias("received_at"), *detail_columns
    )
    newest_first = [desc_nulls_last("received_at"), desc("id")]
    returns = recent_amazon(tables, run_date)
    # Sort only ids and timestamps, then join the text columns back.
    matched = lookup_records(
        messages.drop(*detail_columns), returns, ["order_id"], newest_first
    )
    return matched.select("id", "order_id", "position", "received_at").join(
        messages.select("id", *detail_columns), "id"
    )


def message_lookup(
    spark: SparkSession, data_dir: str, requests: str | None = None
) -> DataFrame:
    """Look up full messages in bulk by id, order or ASIN.

    ``requests`` is the path to a Parquet table of ``key_type`` and ``key``. The default requests
    cover the reply queue, cancelled orders and ASINs returned as not as described.
    """
    tables = Tables(spark, data_dir)
    requests_df = (
        spark.read.parquet(requests) if requests else _build_default_requests(tables)
    )
    return lookup_requested_messages(tables.support_messages, requests_df)


def root_cause_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's root cause, masked until staff have confirmed it."""
    tables = Tables(spark, data_dir)
    return causes.get_confirmation_status(
        tables.support_messages, tables.message_app_logs
    )


def root_cause_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count monthly messages per canonical root cause, and write unmapped ones out for review."""
    tables = Tables(spark, data_dir)
    canonical_causes = materialize(causes.get_canonical_causes(tables.message_app_logs))
    unmapped = causes.find_unmapped_causes(tables.support_messages, canonical_causes)
    unmapped.write.parquet(output_dir or new_scratch_path(spark, "unmapped-causes"))
    return causes.count_causes_by_month(tables.support_messages, canonical_causes)


def message_tag_counts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 30,
) -> DataFrame:
    """Count messages per channel and tag over the last ``days`` days, with the latest example."""
    lookback_period = Period.lookback(run_date, days=days)
    return inbox.count_tags(
        filter_by_period(
            Tables(spark, data_dir).support_messages, "date", lookback_period
        )
    )


def message_tag_samples(
    spark: SparkSession, data_dir: str, tag: str | None = None, k: int = 5
) -> DataFrame:
    """Return the latest messages per channel and tag, with the phrase that triggered the tag."""
    messages = filter_by_conditions(
        Tables(spark, data_dir).support_messages, equal={"tag_name": tag}
    )
    return inbox.get_latest_tag_samples(messages, k)


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eBay and Shopify messages as plain text, with Shopify attachments as arrays."""
    messages = Tables(spark, data_dir).support_messages
    return inbox.decode_messages(messages.where(col("source").isin(EBAY, SHOPIFY)))


def support_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily support tool activity by channel, store and action."""
    tables = Tables(spark, data_dir)
    return tool_log.aggregate_daily_activity(
        tables.message_app_logs, tables.support_messages
    )


def support_log_search(
    spark: SparkSession,
    data_dir: str,
    term: str = "carrier",
    day: date | None = None,
    source: int | None = None,
    store: int | None = None,
    action: str | None = None,
    user_id: int | None = None,
    staff: str | None = None,
) -> DataFrame:
    """Search the support tool's log payloads for a term, to audit user actions.

    ``staff`` is the path to a Parquet table of ``user_id`` and ``user_name``, used to add names.
    """
    tables = Tables(spark, data_dir)
    filters = {
        "log_date": day,
        "source": source,
        "sub_source": store,
        "action": action,
        "user_id": user_id,
    }
    matched = search_text(
        filter_by_conditions(tool_log.normalize_logs(tables.message_app_logs), filters),
        ["data"],
        term,
    )
    if staff:
        matched = tool_log.with_user_name(matched, spark.read.parquet(staff))
    return tool_log.with_store_name(matched, tables.support_messages)


def phrase_dictionary(
    spark: SparkSession,
    data_dir: str,
    send_type: int | None = None,
    added_by: int | None = None,
    added_since: date | None = None,
    term: str | None = None,
) -> DataFrame:
    """List the support tool's phrases by type, with who first added each and when."""
    entries = tool_log.extract_phrase_entries(Tables(spark, data_dir).message_app_logs)
    filters = {"send_type": send_type, "added_by": added_by}
    phrases = filter_by_conditions(tool_log.summarize_phrases(entries), filters)
    if added_since:
        phrases = phrases.where(Period(added_since).contains("first_added"))
    return search_text(phrases, ["phrase"], term) if term else phrases


def _build_default_requests(tables: Tables) -> DataFrame:
    cancelled_orders = tables.order_transaction.where(
        col("order_status") == CANCELLED_STATUS
    )
    keys_by_type = {
        "id": inbox.filter_awaiting_reply(tables.support_messages).select(
            message_key()
        ),
        "order": cancelled_orders.select("order_id"),
        "asin": tables.amazon_returns.where(col("reason") == AMAZON_NAD_REASON).select(
            "asin"
        ),
    }
    return union_with_label(
        {key_type: df.toDF("key") for key_type, df in keys_by_type.items()}, "key_type"
    )
