"""Helpers for reading the inbox as a stream and processing all available micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marketlens.sources.schemas import table_schema
from marketlens.sources.stored_table import StoredTable


def read_inbox_stream(
    spark: SparkSession, inbox: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``<inbox>/<table_name>`` with the declared schema."""
    reader = spark.readStream.schema(table_schema(table_name)).option(
        "recursiveFileLookup", True
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{inbox}/{table_name}")


def process_available_batches(writer: DataStreamWriter, root: str) -> None:
    """Run the stream until all available data is processed, checkpointing under ``root``."""
    checkpointed_writer = writer.option("checkpointLocation", f"{root}/progress")
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()


def make_idempotent_handler(
    table: StoredTable, process_batch: Callable[[DataFrame, dict[str, int]], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap a non-idempotent batch handler, such as a running count, to skip committed batches.

    Spark replays the last batch after a crash. ``process_batch`` receives metadata containing the
    batch id and must commit it to ``table`` with its rows so that replays can be detected.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version.info.get("batch_id", -1) < batch_id:
            process_batch(batch_df, {"batch_id": batch_id})

    return handle_batch
