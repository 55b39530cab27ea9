"""Tests for publishing, validating, rolling back and sharing reports, including failure paths."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from marketlens.jobs import share
from marketlens.jobs.refresh import RowCountCheckError, refresh_log, refresh_reports
from marketlens.plans.returns import reports
from marketlens.plans.returns.reports import (
    AMAZON_MISMATCHES,
    AMAZON_REASONS,
    EBAY_REASONS,
)
from marketlens.session import new_scratch_path
from marketlens.sources.report_store import ReportStore
from marketlens.sources.tables import SourceError, Tables
from marketlens.sources.versions import VersionedFolder, VersionError
from tests.helpers import failing, make_records, collect_rows

MONDAY = date(2026, 7, 13)
TUESDAY = date(2026, 7, 14)
NOT_AS_DESCRIBED = "AMZ-PG-BAD-DESC"


@pytest.fixture
def tables(spark, data):
    """Return a factory for tables with the given Amazon returns and titles, plus one eBay return."""

    def build_tables(
        returns=(("A", "B1", NOT_AS_DESCRIBED),),
        titles=(),
        ebay_reason="NOT_AS_DESCRIBED",
    ):
        uk_market = {"market_place": "UK"}
        ebay_return = ("O1", 10, 0, datetime(2026, 7, 1), ebay_reason)
        data_dir = data(
            amazon_returns=make_records(
                "sku asin reason", *returns, request_date=MONDAY, **uk_market
            ),
            listing_data=make_records(
                "ref_id title", *titles, which_channel=1, wrong_sku=0, **uk_market
            ),
            ebay_returns=make_records(
                "order_id item_id res_his_order request_date reason", ebay_return
            ),
            order_transaction=make_records("order_id item_id sku", ("O1", "10", "E")),
        )
        return Tables(spark, data_dir)

    return build_tables


@pytest.fixture
def store(spark, tmp_path):
    """Return a factory that reopens the same report store, as a new run or reader would."""
    return lambda: ReportStore(spark, f"{tmp_path}/reports")


def test_failed_row_count_check_reports_threshold_and_publishes_nothing(tables, store):
    refresh_reports(tables(), store(), MONDAY, {}, reports.REASON_REPORTS)
    with pytest.raises(
        RowCountCheckError, match=f"{EBAY_REASONS} has 1 rows, under its floor of 2"
    ):
        updated_tables = tables([("A", "B1", "NEW")])
        refresh_reports(
            updated_tables, store(), TUESDAY, {EBAY_REASONS: 2}, reports.REASON_REPORTS
        )

    assert collect_rows(store().read(AMAZON_REASONS), "reason generated_on") == [
        (NOT_AS_DESCRIBED, MONDAY)
    ]
    assert collect_rows(
        refresh_log(store()).read(), "run_date report passed outcome live_date"
    )[2:] == [
        (TUESDAY, AMAZON_REASONS, True, "refused", MONDAY),
        (TUESDAY, EBAY_REASONS, False, "refused", MONDAY),
    ]


def test_uncommitted_refresh_is_not_visible_and_can_be_retried(tables, store):
    refresh_reports(tables(), store(), MONDAY, {}, reports.REASON_REPORTS)
    updated_tables = tables([("A", "B1", "NEW")])
    with failing(VersionedFolder, "commit"):
        refresh_reports(updated_tables, store(), TUESDAY, {}, reports.REASON_REPORTS)
    assert collect_rows(store().read(AMAZON_REASONS), "reason") == [(NOT_AS_DESCRIBED,)]

    refresh_reports(updated_tables, store(), TUESDAY, {}, reports.REASON_REPORTS)
    assert collect_rows(store().read(AMAZON_REASONS), "reason") == [("NEW",)]
    outcomes_df = refresh_log(store()).read().select("run_date", "outcome").distinct()
    assert collect_rows(outcomes_df) == [
        (MONDAY, "published"),
        (TUESDAY, "failed"),
        (TUESDAY, "published"),
    ]


def test_missing_source_fails_refresh_and_is_logged(spark, store, tmp_path):
    with pytest.raises(SourceError, match="ebay_returns"):
        refresh_reports(Tables(spark, str(tmp_path)), store(), TUESDAY)
    assert store().generated_on is None
    assert "ebay_returns is missing" in refresh_log(store()).read().first().detail


def test_rollback_reverts_all_reports_and_requires_earlier_version(tables, store):
    for run_date in (MONDAY, TUESDAY):
        refresh_reports(tables(), store(), run_date, {}, reports.REASON_REPORTS)
    store().roll_back()
    for name in reports.REASON_REPORTS:
        assert collect_rows(store().read(name), "generated_on") == [(MONDAY,)]
    with pytest.raises(VersionError):
        store().roll_back()


def test_badge_requires_three_mismatches_and_forty_percent_rate(tables, store):
    counts_by_sku = {
        "3 of 7": (3, 7),
        "4 of 10": (4, 10),
        "3 of 8": (3, 8),
        "2 of 2": (2, 2),
    }
    returns = [
        (sku, "B1", NOT_AS_DESCRIBED if n < mismatches else "OTHER")
        for sku, (mismatches, total) in counts_by_sku.items()
        for n in range(total)
    ]
    refresh_reports(tables(returns), store(), TUESDAY, {}, reports.MISMATCH_REPORTS)
    badges = dict(collect_rows(store().read(AMAZON_MISMATCHES), "sku badge"))
    assert badges == {"3 of 7": 1, "4 of 10": 1, "3 of 8": 0, "2 of 2": 0}


def test_previous_titles_take_precedence_by_sku_then_listing(tables, store):
    previous_tables = tables(
        [
            ("kept", "B1", NOT_AS_DESCRIBED),
            ("old name", "B2", NOT_AS_DESCRIBED),
            ("untitled", "B3", NOT_AS_DESCRIBED),
        ],
        [("B1", "First"), ("B2", "Second"), ("B3", " ")],
    )
    current_tables = tables(
        [
            ("kept", "B2", NOT_AS_DESCRIBED),
            ("new name", "B2", NOT_AS_DESCRIBED),
            ("untitled", "B3", NOT_AS_DESCRIBED),
            (None, "B4", NOT_AS_DESCRIBED),
        ],
        [("B2", "Changed"), ("B3", "\tFresh ")],
    )
    refresh_reports(previous_tables, store(), MONDAY, {}, reports.MISMATCH_REPORTS)
    refresh_reports(current_tables, store(), TUESDAY, {}, reports.MISMATCH_REPORTS)
    titles = dict(collect_rows(store().read(AMAZON_MISMATCHES), "sku title"))
    assert titles == {
        "kept": "First",
        "new name": "Second",
        "untitled": "Fresh",
        None: "",
    }


def test_previous_mismatch_reports_are_kept_when_either_is_empty(tables, store, caplog):
    refresh_reports(tables(), store(), MONDAY, {})
    refresh_reports(
        tables([("NEW", "B1", NOT_AS_DESCRIBED)], ebay_reason="OTHER"),
        store(),
        TUESDAY,
        {},
    )
    assert "keeping both previous mismatch lists" in caplog.text
    assert collect_rows(store().read(AMAZON_MISMATCHES), "sku generated_on") == [
        ("A", MONDAY)
    ]
    assert collect_rows(store().read(reports.AMAZON_SKUS), "sku generated_on") == [
        ("NEW", TUESDAY)
    ]


@pytest.fixture
def shared(spark, tmp_path):
    return lambda: share.shared_table(spark, f"{tmp_path}/shared")


def read_stage_outcomes(store):
    return [
        row[1:]
        for row in collect_rows(
            share.stage_log(store).read(), "logged_at stage outcome"
        )
    ]


def test_share_is_skipped_when_row_count_check_fails(tables, store, shared):
    with pytest.raises(RowCountCheckError):
        share.refresh_and_share(tables([]), store(), shared(), MONDAY)
    assert read_stage_outcomes(store()) == [("refresh", "failed"), ("share", "skipped")]
    assert not shared().version.number


def test_failed_share_keeps_reports_and_can_be_retried(tables, store, shared):
    share.refresh_and_share(tables(), store(), shared(), MONDAY)
    external_df = (
        shared().read().limit(1).withColumns({"report": lit("theirs"), "sku": lit("X")})
    )
    shared().upsert(external_df, share.SHARED_KEY)

    with failing(share.StoredTable, "upsert"):
        share.refresh_and_share(
            tables([("NEW", None, NOT_AS_DESCRIBED)]), store(), shared(), TUESDAY
        )
    assert read_stage_outcomes(store())[2:] == [
        ("refresh", "succeeded"),
        ("share", "failed"),
    ]

    for _ in range(2):
        share.share_reports(store(), shared())
        assert collect_rows(shared().read(), "sku created_on updated_on") == [
            ("A", MONDAY, MONDAY),
            ("E", MONDAY, TUESDAY),
            ("NEW", TUESDAY, TUESDAY),
            ("X", MONDAY, MONDAY),
        ]


def test_incomplete_report_is_not_shared(tables, store, shared):
    refresh_reports(tables(), store(), MONDAY, {}, reports.SKU_REPORTS)
    next(Path(store().root).glob("data/*/*/*.json")).write_text("")
    with pytest.raises(share.IncompleteReportsError, match="0 of its 1 rows"):
        share.share_reports(store(), shared())


def test_refresh_cleans_up_intermediates_on_success_and_failure(spark, tables, store):
    scratch_dir = Path(new_scratch_path(spark, "probe")).parent
    source_tables = tables()
    paths_before = set(scratch_dir.glob("*"))
    refresh_reports(source_tables, store(), MONDAY, {})
    with pytest.raises(RowCountCheckError):
        refresh_reports(source_tables, store(), TUESDAY)
    with failing(ReportStore, "stage"):
        refresh_reports(source_tables, store(), TUESDAY, {})
    assert scratch_dir.exists() and set(scratch_dir.glob("*")) == paths_before
