"""Maintain the latest record for each support message across repeated inbox syncs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct

from marketlens.functions.columns import is_true
from marketlens.operators.joins import anti_join, semi_join, drop_null_keys
from marketlens.plans.messages.inbox import is_unresolved
from marketlens.sources.stored_table import StoredTable, id_block
from marketlens.streaming.inbox import (
    process_available_batches,
    make_idempotent_handler,
    read_inbox_stream,
)

MESSAGE_KEY = ["source", "message_id"]


def get_current_messages_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of each message's highest-id version, with ``needs_reply`` and ``sync_count``."""
    return StoredTable(spark, f"{root}/messages", "id_block", id_block())


def get_quarantined_messages_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of rows quarantined for having a null ``message_id``."""
    return StoredTable(spark, f"{root}/unkeyed", "batch", "batch_id")


def sync_messages(
    spark: SparkSession, inbox: str, root: str, files_per_batch: int | None = None
) -> None:
    """Upsert synced messages into :func:`get_current_messages_table`, regardless of arrival order.

    A new version has a new id and may move to another partition, so the batch's keys are looked up
    across the whole table. Only those messages are deduplicated, and only the partitions that hold
    their stored or incoming versions are rewritten.
    """
    table = get_current_messages_table(spark, root)
    quarantine_table = get_quarantined_messages_table(spark, root)

    def process_batch(batch_df: DataFrame, commit_info: dict[str, int]) -> None:
        batch_id = commit_info["batch_id"]
        null_key_df = batch_df.where(isnull("message_id")).withColumn(
            "batch_id", lit(batch_id)
        )
        quarantine_table.replace_partitions(null_key_df, [str(batch_id)])

        updates_df = drop_null_keys(batch_df, ["message_id"]).withColumns(
            {
                "needs_reply": is_true((col("no_reply") == 0) & is_unresolved()),
                "sync_count": lit(1).cast("bigint"),
            }
        )
        matched_df = semi_join(
            table.read(schema=updates_df.schema), updates_df, MESSAGE_KEY
        )
        affected_partitions = table.partitions_of(matched_df.unionByName(updates_df))
        existing_df = table.read(affected_partitions, updates_df.schema)
        latest_df = _deduplicate_messages(
            semi_join(existing_df, updates_df, MESSAGE_KEY).unionByName(updates_df)
        )
        unchanged_df = anti_join(existing_df, updates_df, MESSAGE_KEY)
        table.replace_partitions(
            unchanged_df.unionByName(latest_df), affected_partitions, info=commit_info
        )

    messages_stream = read_inbox_stream(
        spark, inbox, "support_messages", files_per_batch
    )
    process_available_batches(
        messages_stream.writeStream.foreachBatch(
            make_idempotent_handler(table, process_batch)
        ),
        root,
    )


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    payload = struct(*messages_df.drop(*MESSAGE_KEY, "sync_count").columns)
    return (
        messages_df.groupBy(*MESSAGE_KEY)
        .agg(
            max_by(payload, "id").alias("newest"),
            F.sum("sync_count").alias("sync_count"),
        )
        .select(*MESSAGE_KEY, "newest.*", "sync_count")
    )
