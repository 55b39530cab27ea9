"""Tests for the streaming jobs: late, duplicate and out-of-order data, and crash recovery."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from marketlens.plans.returns.reports import AMAZON_REASONS, EBAY_SKUS
from marketlens.sources.report_store import ReportStore
from marketlens.sources.stored_table import StoredTable
from marketlens.sources.tables import Tables
from marketlens.sources.versions import VersionedFolder
from marketlens.streaming import ad_spend, messages, refunds, reports
from tests.helpers import failing, make_records, collect_rows, write_table

MAY = date(2026, 5, 4)
JULY = date(2026, 7, 1)
RUN_DATE = date(2026, 7, 14)


@pytest.fixture
def inbox(tmp_path):
    return f"{tmp_path}/inbox"


@pytest.fixture
def root(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def deliver(spark, tmp_path):
    file_counter = count()
    return lambda table, records: write_table(
        tmp_path / "inbox" / table / f"{next(file_counter)}.parquet", table, records
    )


def simulate_crash_before_checkpoint_commit(tmp_path):
    """Delete the latest checkpoint commit to simulate a crash right after the sink commit."""
    commits_dir = tmp_path / "output" / "progress" / "commits"
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    (commits_dir / f".{latest_commit.name}.crc").unlink()


def test_reports_apply_corrections_and_recover_from_crash(
    spark, data, inbox, root, deliver
):
    order_lines = make_records("order_id item_id sku", ("O1", "10", "A"))
    tables = Tables(spark, data(order_transaction=order_lines))
    columns = "order_id item_id res_his_order request_date seller_refund_amount"
    ebay_returns = make_records(columns, ("O1", 10, 0, datetime(2026, 7, 1), 7.0))

    def make_amazon_returns(*rows):
        return make_records("id request_date refunded_amount", *rows)

    def read_report(name):
        report_df = reports.get_report_store(spark, root).read(name)
        return collect_rows(report_df, "return_count total_refunded")

    deliver("amazon_returns", make_amazon_returns((1, JULY, None), (2, MAY, 2.0)))
    deliver("ebay_returns", ebay_returns)
    reports.refresh_from_stream(tables, inbox, root, RUN_DATE)

    deliver("ebay_returns", ebay_returns)
    deliver("amazon_returns", make_amazon_returns((1, JULY, 50.0), (3, JULY, 3.0)))
    deliver("amazon_returns", make_amazon_returns((1, JULY, 10.0)))
    with failing(ReportStore, "publish"):
        reports.refresh_from_stream(tables, inbox, root, RUN_DATE)
    assert read_report(AMAZON_REASONS) == [(2, 2.0)]

    reports.refresh_from_stream(tables, inbox, root, RUN_DATE)
    assert (read_report(AMAZON_REASONS), read_report(EBAY_SKUS)) == (
        [(3, 15.0)],
        [(1, 7.0)],
    )

    reports.refresh_from_stream(tables, inbox, root, date(2026, 8, 14))
    assert read_report(AMAZON_REASONS) == [(2, 13.0)]


def test_message_sync_keeps_latest_version_when_out_of_order(
    spark, inbox, root, deliver, tmp_path
):
    def make_messages(*rows):
        # The messages are synthetic test data.
        return make_records(
            "id message_id message_content is_resolved", *rows, source=1, no_reply=0
        )

    large_id = 2**30
    deliver(
        "support_messages", make_messages((5, "m1", "first", 0), (6, None, "no key", 0))
    )
    deliver(
        "support_messages",
        make_messages((large_id, "m1", None, 1), (large_id + 1, "m2", "hi", 0)),
    )
    messages.sync_messages(spark, inbox, root, files_per_batch=1)
    simulate_crash_before_checkpoint_commit(tmp_path)
    deliver("support_messages", make_messages((7, "m1", "late", 0)))
    messages.sync_messages(spark, inbox, root)

    current_df = messages.get_current_messages_table(spark, root).read()
    assert collect_rows(
        current_df, "message_id id message_content needs_reply sync_count"
    ) == [
        ("m1", large_id, None, False, 3),
        ("m2", large_id + 1, "hi", True, 1),
    ]
    assert collect_rows(
        messages.get_quarantined_messages_table(spark, root).read(), "id"
    ) == [(6,)]


def test_late_ad_metrics_rewrite_only_their_week_partition(
    spark, inbox, root, deliver, tmp_path
):
    def make_metrics(*rows):
        return make_records(
            "date record_type spend", *rows, source=1, sales=Decimal(10)
        )

    deliver(
        "ppc_performance",
        make_metrics((MAY, "ad", Decimal(1)), (JULY, "ad", Decimal(2))),
    )
    with failing(StoredTable, "replace_partitions"):
        ad_spend.track_ad_spend(spark, inbox, root)
    ad_spend.track_ad_spend(spark, inbox, root)
    simulate_crash_before_checkpoint_commit(tmp_path)
    partitions_before = ad_spend.get_daily_totals_table(spark, root).version.folders

    deliver(
        "ppc_performance",
        make_metrics((MAY, "ad", Decimal(4)), (MAY, "keyword", Decimal(4))),
    )
    ad_spend.track_ad_spend(spark, inbox, root)
    totals = ad_spend.get_daily_totals_table(spark, root)
    assert collect_rows(totals.read(), "spend_date spend acos") == [
        (MAY, 5.0, 25.0),
        (JULY, 2.0, 20.0),
    ]
    assert totals.version.folders["2026-06-29"] == partitions_before["2026-06-29"]


def test_refunds_match_exactly_once_in_any_arrival_order(
    spark, inbox, root, deliver, tmp_path
):
    def make_returns(*rows):
        return make_records("id order_id request_date", *rows, item_id=1)

    def make_postings(*rows):
        defaults = {
            "item_id": 1,
            "source": 1,
            "event": "RefundEventList",
            "amount": -5.0,
        }
        return make_records("id order_id date charge_type", *rows, **defaults)

    deliver("amazon_returns", make_returns((1, "O1", JULY)))
    deliver("order_expenses", make_postings((20, "O2", MAY, "Principal|0")))
    deliver("order_expenses", make_postings((21, "O1", JULY, "Principal")))
    refunds.match_refunds(spark, inbox, root)
    simulate_crash_before_checkpoint_commit(tmp_path)

    deliver("amazon_returns", make_returns((2, "O2", MAY)))
    deliver(
        "order_expenses",
        make_postings(
            (10, "O1", date(2026, 7, 31), "Principal"),
            (11, "O1", date(2026, 8, 1), "Principal"),
            (12, "O1", date(2026, 6, 30), "Principal"),
            (13, "O1", JULY, "Tax"),
        ),
    )
    refunds.match_refunds(spark, inbox, root)
    matched_df = refunds.read_matched_refunds(spark, root)
    assert collect_rows(matched_df, "return_id posting_id lag_days refunded") == [
        (1, 10, 30, 5.0),
        (1, 21, 0, 5.0),
        (2, 20, 0, 5.0),
    ]


def test_refund_batch_is_stateless_and_prunes_partitions_outside_match_window(
    spark, inbox, root, deliver, tmp_path
):
    old_date = date(2019, 1, 7)
    posting_defaults = {
        "source": 1,
        "event": "RefundEventList",
        "charge_type": "Principal",
        "item_id": 1,
    }
    return_requests = [("O1", old_date), ("O2", MAY)]
    deliver(
        "amazon_returns",
        make_records("order_id request_date", *return_requests, item_id=1),
    )
    deliver("order_expenses", [])
    refunds.match_refunds(spark, inbox, root)
    (may_partition_file,) = tmp_path.glob(f"output/events/data/*/week={MAY}/*.parquet")
    may_partition_file.write_text("made unreadable for the test")

    deliver(
        "order_expenses",
        make_records("order_id date", ("O1", old_date), **posting_defaults),
    )
    refunds.match_refunds(spark, inbox, root)
    assert collect_rows(
        refunds.read_matched_refunds(spark, root), "order_id lag_days"
    ) == [("O1", 0)]
    assert not (tmp_path / "output" / "progress" / "state").exists()


def test_backlog_publishes_once_and_idle_run_skips_publish(
    spark, data, inbox, root, deliver
):
    tables = Tables(spark, data())
    deliver("ebay_returns", [])
    for return_id in range(3):
        deliver("amazon_returns", make_records("id request_date", (return_id, JULY)))
    for _ in range(2):
        reports.refresh_from_stream(tables, inbox, root, RUN_DATE, files_per_batch=1)
    store = reports.get_report_store(spark, root)
    assert collect_rows(store.read(AMAZON_REASONS), "return_count") == [(3,)]
    assert VersionedFolder(spark, store.root).live().number == 1
