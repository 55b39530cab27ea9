"""Parse and aggregate the support tool's action log, which also stores its phrase dictionary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    struct,
)

from marketlens.functions.columns import alias_all, recode
from marketlens.functions.json_text import json_integer, json_string
from marketlens.functions.measures import whole_number
from marketlens.functions.text import non_blank
from marketlens.operators.aggregates import with_group_totals
from marketlens.operators.joins import lookup, drop_null_keys

PHRASE_ACTION = "phrase_added"

# Maps send_type to the phrase's purpose in the support tool.
PHRASE_TYPES = {
    1: "Warning",
    2: "Block",
    3: "Own warning",
    4: "Root cause",
    5: "Corrective actions",
    6: "Listing flag issue",
}
ROOT_CAUSE_TYPE = 4


def normalize_logs(logs: DataFrame) -> DataFrame:
    """Cast the channel and store codes to integers and rename ``date`` to ``log_date``."""
    codes = {name: whole_number(name) for name in ("source", "sub_source")}
    return logs.withColumns(codes).withColumnRenamed("date", "log_date")


def with_store_name(df: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the store name ``ss_name``, looked up from ``messages`` because the log lacks it."""
    store_names = messages.select("sub_source", "ss_name").distinct()
    stores = store_names.groupBy("sub_source").agg(F.min("ss_name").alias("ss_name"))
    return lookup(df, stores, ["sub_source"]).select(*df.columns, "ss_name")


def with_user_name(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_name`` from any table with ``user_id`` and ``user_name`` columns."""
    user_names = users.groupBy("user_id").agg(F.min("user_name").alias("user_name"))
    return lookup(df, user_names, ["user_id"]).select(*df.columns, "user_name")


def aggregate_daily_activity(logs: DataFrame, messages: DataFrame) -> DataFrame:
    """Count log entries, system actions and active users per day, channel, store and action."""
    keys = ["log_date", "source", "sub_source", "action"]
    measures = {
        "log_count": count("*"),
        "system_actions": count_if(col("user_id").isNull()),
        "active_users": count_distinct("user_id"),
    }
    totals = normalize_logs(logs).groupBy(*keys).agg(*alias_all(measures))
    return with_store_name(totals, messages).select(*keys, "ss_name", *measures)


def parse_action_payload(
    logs: DataFrame, action: str, fields: Mapping[str, Column]
) -> DataFrame:
    """Filter the log to ``action`` and add the payload ``fields``, dropping rows where any is null."""
    # Wrap the fields in a generator to block predicate pushdown. Filters pushed down to the scan
    # would parse the payload of every log row, not just the rows for this action.
    payload = inline(array(struct(*alias_all(fields))))
    return drop_null_keys(
        logs.where(col("action") == action).select("*", payload), fields
    )


def extract_phrase_entries(logs: DataFrame) -> DataFrame:
    """Return the valid phrase dictionary additions with their ``send_type`` and ``phrase``."""
    fields = {
        "send_type": json_integer("data", "send_type"),
        "phrase": non_blank(json_string("data", "phrase")),
    }
    return parse_action_payload(logs, PHRASE_ACTION, fields)


def summarize_phrases(entries: DataFrame) -> DataFrame:
    """Deduplicate phrases per type, with who first added each, when, and the type's phrase count."""
    first_entry = F.min(struct(isnull("date"), "date", isnull("user_id"), "user_id"))
    phrases = entries.groupBy("send_type", "phrase").agg(
        recode("send_type", PHRASE_TYPES).alias("type_name"),
        count("*").alias("entry_count"),
        first_entry["date"].alias("first_added"),
        first_entry["user_id"].alias("added_by"),
    )
    return with_group_totals(phrases, ["send_type"], {"phrases_of_type": count("*")})
