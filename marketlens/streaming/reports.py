"""Refresh the four main reports from a stream of returns."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from marketlens.jobs.refresh import refresh_reports
from marketlens.operators.joins import union_all
from marketlens.operators.ranking import deduplicate_by_key
from marketlens.plans.returns.reports import MAIN_REPORTS
from marketlens.session import run_concurrently
from marketlens.sources.report_store import ReportStore
from marketlens.sources.schemas import table_schema
from marketlens.sources.stored_table import StoredTable, id_block
from marketlens.sources.tables import Tables
from marketlens.sources.versions import VersionedFolder
from marketlens.streaming.inbox import process_available_batches, read_inbox_stream

STREAMED_TABLES = ("amazon_returns", "ebay_returns")


def get_returns_table(spark: SparkSession, root: str, table_name: str) -> StoredTable:
    """Return the table holding the latest version of each return streamed from ``table_name``."""
    return StoredTable(spark, f"{root}/{table_name}", "id_block", id_block())


def get_report_store(spark: SparkSession, root: str) -> ReportStore:
    """Return the report store that :func:`refresh_from_stream` maintains under ``root``."""
    return ReportStore(spark, f"{root}/reports")


def refresh_from_stream(
    tables: Tables,
    inbox: str,
    root: str,
    run_date: date,
    files_per_batch: int | None = None,
) -> None:
    """Upsert each batch of returns by id, then republish using the order lines in ``tables``.

    The reports are rebuilt from the stored returns rather than kept as streaming state because
    their window slides, returns get corrected, and ranks can't be updated incrementally. A rebuild
    scans the order lines, so it happens once per run and only if the reports are stale. Both steps
    are idempotent, so replayed or duplicate batches have no effect.
    """
    spark = tables.spark

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_tasks = {
            name: partial(
                get_returns_table(spark, root, name).upsert,
                _deduplicate_returns(batch_df, name),
                ["id"],
            )
            for name in STREAMED_TABLES
        }
        run_concurrently(spark, upsert_tasks)

    # Union both tables into one stream so that they share a single checkpoint and publisher.
    returns_stream = union_all(
        read_inbox_stream(spark, inbox, name, files_per_batch).select(
            struct("*").alias(name),
            struct("_metadata.file_modification_time", "_metadata.file_path").alias(
                "delivery"
            ),
        )
        for name in STREAMED_TABLES
    )
    process_available_batches(
        returns_stream.writeStream.foreachBatch(process_batch), root
    )
    _publish_if_stale(tables, root, run_date)


def _publish_if_stale(tables: Tables, root: str, run_date: date) -> None:
    """Republish stale reports. Source versions are recorded last, so the next run retries after a crash."""
    returns_tables = {
        name: get_returns_table(tables.spark, root, name) for name in STREAMED_TABLES
    }
    source_versions = {
        name: table.version.number for name, table in returns_tables.items()
    }
    store = get_report_store(tables.spark, root)
    publish_log = VersionedFolder(tables.spark, f"{root}/published_from")
    last_published = publish_log.live()
    if store.generated_on != run_date or last_published.info != source_versions:
        returns_dfs = {
            name: table.read(schema=table_schema(name))
            for name, table in returns_tables.items()
        }
        refresh_reports(
            tables.replacing(**returns_dfs), store, run_date, {}, MAIN_REPORTS
        )
        publish_log.commit(last_published, {}, source_versions)


def _deduplicate_returns(batch_df: DataFrame, table_name: str) -> DataFrame:
    """Extract one table's rows from a batch and deduplicate by id, preferring the latest file."""
    returns_df = batch_df.where(col(table_name).isNotNull()).select(
        f"{table_name}.*", "delivery"
    )
    return deduplicate_by_key(
        returns_df, ["id"], [desc("delivery"), desc("created_at")]
    ).drop("delivery")
