"""Match Amazon returns to their refund postings, regardless of arrival order."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, trunc
from pyspark.sql.types import StructType

from marketlens.functions.money import cents_or_zero, currency_label
from marketlens.operators.joins import many_to_many_join, drop_null_keys
from marketlens.plans.returns.ledger import (
    CHARGE_PREFIXES,
    RETURNED_ITEM_KEY,
    filter_refund_postings,
)
from marketlens.session import discarding_intermediates, materialize
from marketlens.sources.stored_table import StoredTable
from marketlens.streaming.inbox import (
    process_available_batches,
    make_idempotent_handler,
    read_inbox_stream,
)

PAIR_COLUMNS = """
    return_id bigint, posting_id bigint, order_id string, lag_days int, ccy string,
    refunded decimal(18,2)"""


def build_refund_events(returns_df: DataFrame, expenses_df: DataFrame) -> DataFrame:
    """Union returns and principal refunds into one event table or stream, flagged by ``posted``."""
    requests_df = returns_df.select(
        *RETURNED_ITEM_KEY,
        "id",
        col("request_date").alias("date"),
        lit(False).alias("posted"),
    )
    postings_df = (
        filter_refund_postings(expenses_df)
        .where(col("charge_type").startswith(CHARGE_PREFIXES["principal"]))
        .select(
            *RETURNED_ITEM_KEY,
            "id",
            "date",
            lit(True).alias("posted"),
            currency_label("currency").alias("ccy"),
            cents_or_zero(-col("amount")).alias("refunded"),
        )
    )
    events_df = requests_df.unionByName(postings_df, allowMissingColumns=True)
    return drop_null_keys(events_df, [*RETURNED_ITEM_KEY, "date"])


def join_returns_to_postings(
    left_df: DataFrame, right_df: DataFrame, max_lag_days: int
) -> DataFrame:
    """Join returns in ``left_df`` to their postings in ``right_df`` up to ``max_lag_days`` later."""
    requests_df = left_df.where(~col("posted")).select(
        *RETURNED_ITEM_KEY,
        col("id").alias("return_id"),
        col("date").alias("request_date"),
    )
    postings_df = right_df.where("posted").withColumnRenamed("id", "posting_id")
    lag_days = datediff("date", "request_date").alias("lag_days")
    return (
        many_to_many_join(requests_df, postings_df, RETURNED_ITEM_KEY)
        .select("return_id", "posting_id", "order_id", lag_days, "ccy", "refunded")
        .where(col("lag_days").between(0, max_lag_days))
    )


def match_refunds(
    spark: SparkSession,
    inbox: str,
    root: str,
    files_per_batch: int | None = None,
    max_lag_days: int = 30,
) -> None:
    """Write each matched return and posting exactly once, for :func:`read_matched_refunds`.

    A stream-stream join would have to either drop late rows or keep unbounded state. Instead,
    events are stored in weekly partitions, and each batch is joined only to the weeks within
    ``max_lag_days`` of it. This matches arbitrarily late rows without any streaming state.
    """
    events_table = StoredTable(spark, f"{root}/events", "week", trunc("date", "week"))
    pairs_table = _get_refund_pairs_table(spark, root)

    @discarding_intermediates()
    def process_batch(batch_df: DataFrame, commit_info: dict[str, int]) -> None:
        incoming_df = materialize(batch_df)
        weeks = events_table.partitions_of(incoming_df)
        existing_df = events_table.read(
            _expand_week_partitions(weeks, max_lag_days), incoming_df.schema
        )
        matched_df = join_returns_to_postings(
            existing_df, incoming_df, max_lag_days
        ).union(
            join_returns_to_postings(
                incoming_df, existing_df.union(incoming_df), max_lag_days
            )
        )
        # Commit the events last so that a replayed batch produces the same pairs.
        batch_id = commit_info["batch_id"]
        pairs_table.replace_partitions(
            matched_df.withColumn("batch_id", lit(batch_id)), [str(batch_id)]
        )
        events_table.replace_partitions(
            events_table.read(weeks, incoming_df.schema).union(incoming_df),
            weeks,
            info=commit_info,
        )

    events_stream = build_refund_events(
        read_inbox_stream(spark, inbox, "amazon_returns", files_per_batch),
        read_inbox_stream(spark, inbox, "order_expenses", files_per_batch),
    )
    process_available_batches(
        events_stream.writeStream.foreachBatch(
            make_idempotent_handler(events_table, process_batch)
        ),
        root,
    )


def read_matched_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Read all return and posting pairs matched so far."""
    return _get_refund_pairs_table(spark, root).read(
        schema=StructType.fromDDL(PAIR_COLUMNS)
    )


def _get_refund_pairs_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, f"{root}/pairs", "batch", "batch_id")


def _expand_week_partitions(weeks: set[str], max_lag_days: int) -> set[str]:
    max_lag_weeks = -(-max_lag_days // 7)
    offsets = [
        timedelta(weeks=offset) for offset in range(-max_lag_weeks, max_lag_weeks + 1)
    ]
    return {
        (date.fromisoformat(week) + offset).isoformat()
        for week in weeks
        for offset in offsets
    }
