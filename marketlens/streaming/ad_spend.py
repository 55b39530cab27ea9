"""Incrementally aggregate streaming ad metrics into daily totals per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from marketlens.operators.joins import drop_null_keys
from marketlens.plans.ads.metrics import (
    METRICS,
    filter_campaign_grain,
    aggregate_metrics,
    with_rates,
)
from marketlens.sources.stored_table import StoredTable
from marketlens.streaming.inbox import (
    process_available_batches,
    make_idempotent_handler,
    read_inbox_stream,
)

CAMPAIGN_DAY_KEY = ["spend_date", "source", "marketplace", "campaign_id"]


def get_daily_totals_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of daily campaign metrics and ``acos`` per marketplace, partitioned by week."""
    return StoredTable(spark, f"{root}/totals", "week", trunc("spend_date", "week"))


def track_ad_spend(
    spark: SparkSession, inbox: str, root: str, files_per_batch: int | None = None
) -> None:
    """Merge each batch into :func:`get_daily_totals_table`, rewriting only the affected weeks.

    A streaming aggregation would have to either drop late rows or keep unbounded state. Adding to
    the stored totals needs no streaming state and handles arbitrarily late corrections.
    """
    table = get_daily_totals_table(spark, root)

    def process_batch(batch_df: DataFrame, commit_info: dict[str, int]) -> None:
        delta_df = aggregate_metrics(batch_df, CAMPAIGN_DAY_KEY)
        weeks = table.partitions_of(batch_df)
        totals_df = aggregate_metrics(
            table.read(weeks, delta_df.schema).unionByName(delta_df), CAMPAIGN_DAY_KEY
        )
        table.replace_partitions(
            with_rates(totals_df, ["acos"]), weeks, info=commit_info
        )

    performance_stream = read_inbox_stream(
        spark, inbox, "ppc_performance", files_per_batch
    )
    metrics_stream = (
        drop_null_keys(filter_campaign_grain(performance_stream), ["date"])
        .withColumnsRenamed({"date": "spend_date", "parent_id": "campaign_id"})
        .select(*CAMPAIGN_DAY_KEY, *METRICS)
    )
    process_available_batches(
        metrics_stream.writeStream.foreachBatch(
            make_idempotent_handler(table, process_batch)
        ),
        root,
    )
