"""Daily refresh job: build the returns reports, validate them, and publish them atomically."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from marketlens.plans.returns import reports
from marketlens.plans.returns.mismatch import build_review_list
from marketlens.session import discarding_intermediates, run_concurrently
from marketlens.sources.report_store import ReportStore, StagedReport
from marketlens.sources.run_log import RunLog, summarize_error
from marketlens.sources.tables import Tables

log = logging.getLogger(__name__)

# Row counts below these thresholds indicate a broken feed or filter, not a real drop in returns.
PRODUCTION_MIN_ROWS = {
    reports.AMAZON_REASONS: 40,
    reports.AMAZON_SKUS: 900,
    reports.EBAY_REASONS: 20,
    reports.EBAY_SKUS: 250,
}
NON_EMPTY_MIN_ROWS = dict.fromkeys(reports.MAIN_REPORTS, 1)

_LOG_COLUMNS = """
    run_date date, report string, row_count bigint, min_rows bigint, passed boolean,
    published boolean, live_date date, outcome string, detail string"""


class RowCountCheckError(Exception):
    """Raised when a report is below its minimum row count. Nothing is published."""


def refresh_log(store: ReportStore) -> RunLog:
    """Return the store's refresh log, which has one record per run and report."""
    return RunLog(store.spark, f"{store.root}/run_log", _LOG_COLUMNS)


def refresh_reports(
    tables: Tables,
    store: ReportStore,
    run_date: date,
    min_rows: Mapping[str, int] = PRODUCTION_MIN_ROWS,
    names: Sequence[str] = reports.ALL_REPORTS,
) -> None:
    """Publish the named reports for ``run_date`` as the store's next version.

    The reports are staged concurrently and counted by reading them back, so ``min_rows`` is
    checked against the data that readers would see. Raises :class:`RowCountCheckError` if a report
    has too few rows. On any failure, the live version is left unchanged and the run is logged.
    """
    staged: dict[str, StagedReport] = {}
    published: dict[str, StagedReport] = {}

    def log_outcome(outcome: str, detail: str | None = None) -> None:
        row_counts = {name: report.row_count for name, report in staged.items()}
        log.info("refresh for %s %s; rows: %s", run_date, outcome, row_counts)
        if detail:
            log.warning("the live reports stay as they were: %s", detail)
        refresh_log(store).append(
            {
                "run_date": run_date,
                "report": name,
                "row_count": row_counts.get(name),
                "min_rows": min_rows.get(name, 0),
                "passed": row_counts.get(name, -1) >= min_rows.get(name, 0),
                "published": outcome == "published" and name in published,
                "live_date": store.generated_on,
                "outcome": outcome,
                "detail": detail,
            }
            for name in names
        )

    try:
        with discarding_intermediates():
            sources = reports.with_shared_lines(tables, names, run_date)
            tasks = {
                name: partial(_stage_report, name, sources, store, run_date)
                for name in names
            }
            staged = run_concurrently(tables.spark, tasks)
        _check_min_rows(staged, min_rows)
        published = _drop_incomplete_lists(staged)
        store.publish(published, run_date)
    except Exception as error:
        log_outcome(
            "refused" if isinstance(error, RowCountCheckError) else "failed",
            summarize_error(error),
        )
        raise
    log_outcome("published")


def _stage_report(
    name: str, tables: Tables, store: ReportStore, run_date: date
) -> StagedReport:
    report_df = reports.build_report(name, tables, run_date)
    if name in reports.MISMATCH_REPORTS:
        report_df = build_review_list(
            report_df, previous=store.read(name) if name in store else None
        )
    return store.stage(report_df, run_date)


def _check_min_rows(
    staged: Mapping[str, StagedReport], min_rows: Mapping[str, int]
) -> None:
    violations = [
        f"{name} has {report.row_count} rows, under its floor of {min_rows[name]}"
        for name, report in staged.items()
        if report.row_count < min_rows.get(name, 0)
    ]
    if violations:
        raise RowCountCheckError("; ".join(violations))


def _drop_incomplete_lists(
    staged: Mapping[str, StagedReport],
) -> dict[str, StagedReport]:
    """Exclude both mismatch lists from publishing if either is empty.

    The lists are read together, and publishing an empty one would lose its carried-over titles.
    """
    empty_reports = [
        n for n in reports.MISMATCH_REPORTS if n in staged and not staged[n].row_count
    ]
    if not empty_reports:
        return dict(staged)
    log.warning(
        "no rows in %s; keeping both previous mismatch lists",
        " and ".join(empty_reports),
    )
    return {
        name: report
        for name, report in staged.items()
        if name not in reports.MISMATCH_REPORTS
    }
