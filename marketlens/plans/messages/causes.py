"""Message root causes, which are suggested by a model and must be confirmed by staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    trunc,
    when,
)

from marketlens.functions.columns import is_true
from marketlens.functions.json_text import json_integer
from marketlens.functions.text import non_blank
from marketlens.operators.joins import anti_join, lookup, drop_null_keys
from marketlens.plans.messages.inbox import reporting_date
from marketlens.plans.messages.tool_log import (
    ROOT_CAUSE_TYPE,
    extract_phrase_entries,
    parse_action_payload,
)

CONFIRMATION_ACTION = "root_cause_confirmed"
UNCONFIRMED_LABEL = "LLM suggestion (not confirmed)"
OTHER = "Other"


def get_confirmation_status(messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the confirmation status, time and display label for each message with a root cause.

    Message ids are not unique across channels, so a confirmation applies only to the channel in
    its ``source``, or to all channels if that is null.
    """
    message_id = json_integer("data", "message_row_id", allow_quoted=True)
    confirmations = (
        parse_action_payload(logs, CONFIRMATION_ACTION, {"message_row_id": message_id})
        .groupBy(col("message_row_id").alias("id"), "source")
        .agg(F.min("date").alias("date"))
        .groupBy("id")
        .agg(collect_list(struct("source", "date")).alias("per_channel"))
    )
    channel_matches = F.filter(
        "per_channel", lambda c: c["source"].isNull() | (c["source"] == col("source"))
    )
    is_confirmed = is_true(array_size(channel_matches) > 0)
    return lookup(
        drop_null_keys(messages, ["root_cause"]), confirmations, ["id"]
    ).select(
        "source",
        "id",
        is_confirmed.alias("confirmed"),
        array_min(channel_matches["date"]).alias("confirmed_at"),
        when(is_confirmed, col("root_cause"))
        .otherwise(UNCONFIRMED_LABEL)
        .alias("root_cause_display"),
    )


def get_canonical_causes(logs: DataFrame) -> DataFrame:
    """Return the distinct ``cause`` phrases in the support tool's dictionary."""
    entries = extract_phrase_entries(logs).where(col("send_type") == ROOT_CAUSE_TYPE)
    return entries.select(col("phrase").alias("cause")).distinct()


def count_causes_by_month(messages: DataFrame, causes: DataFrame) -> DataFrame:
    """Count messages per channel, month and canonical cause, grouping unmapped causes as "Other"."""
    counts = (
        _filter_messages_with_cause(messages)
        .groupBy("source", "month", "cause")
        .count()
    )
    return (
        lookup(counts, causes.withColumn("category", col("cause")), ["cause"])
        .groupBy("source", "month", coalesce("category", lit(OTHER)).alias("category"))
        .agg(F.sum("count").alias("message_count"))
    )


def find_unmapped_causes(messages: DataFrame, causes: DataFrame) -> DataFrame:
    """Return messages whose cause is not in the dictionary, so it can be corrected or added."""
    return anti_join(_filter_messages_with_cause(messages), causes, ["cause"])


def _filter_messages_with_cause(messages: DataFrame) -> DataFrame:
    message_causes = drop_null_keys(messages, ["root_cause"]).select(
        "source",
        "id",
        "ss_name",
        trunc(reporting_date(), "month").alias("month"),
        non_blank("root_cause").alias("cause"),
    )
    return drop_null_keys(message_causes, ["cause"])
