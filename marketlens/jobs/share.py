"""Refresh the SKU reports and upsert them into a table shared with other teams."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.jobs.refresh import NON_EMPTY_MIN_ROWS, refresh_reports
from marketlens.operators.joins import union_with_label
from marketlens.plans.returns.reports import SKU_REPORTS
from marketlens.sources.report_store import ReportStore
from marketlens.sources.run_log import RunLog, summarize_error
from marketlens.sources.stored_table import StoredTable
from marketlens.sources.tables import Tables

log = logging.getLogger(__name__)

SHARED_KEY = ("report", "ccy", "sku", "asin")
SHARED_COLUMNS = """
    report string, ccy string, sku string, asin string, return_count bigint,
    total_refunded decimal(18,2), created_on date, updated_on date"""


class IncompleteReportsError(Exception):
    """Raised when a SKU report is missing or empty, or has lost rows since it was published."""


def shared_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the shared table, partitioned by report so writes leave other reports untouched."""
    return StoredTable(spark, root, "report_name", "report")


def stage_log(store: ReportStore) -> RunLog:
    """Return the log that records the outcome of each stage of :func:`refresh_and_share`."""
    schema = "run_date date, stage string, outcome string, detail string"
    return RunLog(store.spark, f"{store.root}/stage_log", schema)


def refresh_and_share(
    tables: Tables, store: ReportStore, target_table: StoredTable, run_date: date
) -> None:
    """Refresh the SKU reports and share them only if the refresh succeeds.

    If sharing fails, the refreshed reports remain live; retry with :func:`share_reports`.
    """
    with _track_stage(store, run_date, "refresh", skipped_on_failure="share"):
        refresh_reports(tables, store, run_date, NON_EMPTY_MIN_ROWS, SKU_REPORTS)
    share_reports(store, target_table)


def share_reports(store: ReportStore, target_table: StoredTable) -> None:
    """Upsert the live SKU reports into the shared table, creating it if it does not exist.

    Rows that are no longer in the reports are left unchanged and can be identified by their stale
    ``updated_on``.
    """
    with _track_stage(store, store.generated_on, "share"):
        reports_df = union_with_label(
            {name: _read_validated_report(store, name) for name in SKU_REPORTS},
            "report",
        )
        updates_df = reports_df.select(
            *SHARED_KEY,
            "return_count",
            "total_refunded",
            col("generated_on").alias("created_on"),
            col("generated_on").alias("updated_on"),
        )
        target_table.upsert(updates_df, SHARED_KEY)


def _read_validated_report(store: ReportStore, name: str) -> DataFrame:
    if name not in store or not store.row_count(name):
        raise IncompleteReportsError(f"there are no rows of {name} to share")
    report_df = store.read(name)
    if (actual_count := report_df.count()) != store.row_count(name):
        raise IncompleteReportsError(
            f"{name} has {actual_count} of its {store.row_count(name)} rows"
        )
    return report_df


@contextmanager
def _track_stage(
    store: ReportStore,
    run_date: date | None,
    stage: str,
    skipped_on_failure: str | None = None,
) -> Iterator[None]:
    def log_outcome(stage_name: str, outcome: str, detail: str | None = None) -> None:
        log.info("%s for %s: %s", stage_name, run_date, outcome)
        stage_log(store).append(
            [
                {
                    "run_date": run_date,
                    "stage": stage_name,
                    "outcome": outcome,
                    "detail": detail,
                }
            ]
        )

    try:
        yield
    except Exception as error:
        log_outcome(stage, "failed", summarize_error(error))
        if skipped_on_failure:
            log_outcome(skipped_on_failure, "skipped")
        raise
    log_outcome(stage, "succeeded")
