"""Named queries that run a job and return its output.

Each query writes to ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries with several run dates replay them in order, as in a backfill or
a recovery drill.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, substring_index
from pyspark.sql.types import StructType

from marketlens.functions.periods import ONE_DAY, add_months
from marketlens.jobs import load, share
from marketlens.jobs.ad_sync import AdSync
from marketlens.jobs.published import read_live_reports
from marketlens.jobs.refresh import (
    NON_EMPTY_MIN_ROWS,
    PRODUCTION_MIN_ROWS,
    RowCountCheckError,
    refresh_log,
    refresh_reports,
)
from marketlens.plans.returns import reports
from marketlens.plans.returns.normalize import get_tables_as_of
from marketlens.session import new_scratch_path
from marketlens.settings import DEFAULT_RUN_DATE
from marketlens.sources.report_store import ReportStore
from marketlens.sources.tables import Tables


def daily_report_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    floors: Mapping[str, int] = NON_EMPTY_MIN_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the six returns reports and return the rows of the live version."""
    store = _report_store(spark, output_dir)
    with suppress(RowCountCheckError):
        refresh_reports(Tables(spark, data_dir), store, run_date, floors)
    return read_live_reports(store, reports.ALL_REPORTS).select(
        "report",
        "ccy",
        "rank",
        "subject",
        coalesce("return_count", "nad_count").alias("return_count"),
        coalesce("total_refunded", "nad_refund").alias("refund"),
        "generated_on",
    )


def refresh_floor_guard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    floors: Mapping[str, int] = PRODUCTION_MIN_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the main reports for yesterday and today, and return the run log.

    Today's run is checked against the minimum row counts in ``floors``.
    """
    tables = Tables(spark, data_dir)
    store = _report_store(spark, output_dir)
    for day, min_rows in ((run_date - ONE_DAY, NON_EMPTY_MIN_ROWS), (run_date, floors)):
        with suppress(RowCountCheckError):
            refresh_reports(tables, store, day, min_rows, reports.MAIN_REPORTS)
    return refresh_log(store).read().drop("outcome", "detail", "logged_at")


def report_rollback(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    weeks: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay weekly refreshes of the reason reports, roll back the last, and return live rows."""
    tables = Tables(spark, data_dir)
    store = _report_store(spark, output_dir)
    for day in _weekly_run_dates(run_date, weeks):
        refresh_reports(
            get_tables_as_of(tables, day), store, day, {}, reports.REASON_REPORTS
        )
    store.roll_back()
    return read_live_reports(store, reports.REASON_REPORTS).select(
        "report",
        "ccy",
        "reason",
        "return_count",
        "total_refunded",
        "rank",
        "generated_on",
    )


def refresh_and_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    weeks: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh and share the SKU reports for each weekly run date, and return the shared table."""
    tables = Tables(spark, data_dir)
    root = output_dir or new_scratch_path(spark, "sharing")
    store = ReportStore(spark, f"{root}/reports")
    target_table = share.shared_table(spark, f"{root}/shared")
    for day in _weekly_run_dates(run_date, weeks):
        as_of_tables = tables if day == run_date else get_tables_as_of(tables, day)
        with suppress(RowCountCheckError):
            share.refresh_and_share(as_of_tables, store, target_table, day)
    return target_table.read(schema=StructType.fromDDL(share.SHARED_COLUMNS))


def mismatch_report_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the review lists with badges after a refresh that carries over last month's titles."""
    tables = Tables(spark, data_dir)
    store = _report_store(spark, output_dir)
    for day in (add_months(run_date, -1), run_date):
        refresh_reports(tables, store, day, {}, reports.MISMATCH_REPORTS)
    return read_live_reports(store, reports.MISMATCH_REPORTS).select(
        substring_index("report", "_", 1).alias("channel"),
        "rank",
        "sku",
        "listing_id",
        "marketplace",
        "title",
        "list_price",
        "list_currency",
        "total_returns",
        "nad_count",
        "pct_nad",
        "nad_refund",
        "ccy",
        "listing_link",
        "badge",
    )


def source_tables_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load typed returns and order lines into monthly partitions and summarize each partition."""
    root = output_dir or new_scratch_path(spark, "source-tables")
    load.load_source_tables(Tables(spark, data_dir), root)
    return load.summarize_monthly_partitions(spark, root)


def ad_entity_daily_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored advertising state and return the log of status and bid changes."""
    sync = AdSync(spark, output_dir or new_scratch_path(spark, "ad-sync"))
    sync.apply(Tables(spark, data_dir).ppc)
    return sync.change_log().drop("source", "detected_at")


def _report_store(spark: SparkSession, output_dir: str | None) -> ReportStore:
    return ReportStore(spark, output_dir or new_scratch_path(spark, "reports"))


def _weekly_run_dates(run_date: date, weeks: int) -> list[date]:
    return [
        run_date - timedelta(weeks=weeks_ago) for weeks_ago in reversed(range(weeks))
    ]
