"""Tests for the ingestion jobs: monthly copies, CSV deliveries, the database and the ad sync."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import ArrayType, StructType

from marketlens import plain_sql
from marketlens.jobs import load
from marketlens.jobs.ad_sync import AdSync
from marketlens.jobs.deliveries import DeliveredReturns, InvalidLoadError, LoadCounts
from marketlens.plans.returns.queries import (
    ebay_mismatch_candidates,
    ebay_return_reasons,
)
from marketlens.sources.csv_files import load_csv
from marketlens.sources.tables import Tables
from marketlens.sources.versions import VersionedFolder
from tests.helpers import assert_matches_sql, failing, make_records, collect_rows

MONDAY = date(2026, 7, 13)
TUESDAY = date(2026, 7, 14)

# Dummy credentials, used only in tests.
CREDENTIALS = {"user": "reports", "password": "made-up-password"}


def test_reload_overwrites_monthly_table(spark, data, tmp_path):
    def load_returns(*returns):
        data_dir = data(
            amazon_returns=make_records("request_date refunded_amount", *returns)
        )
        load.load_source_tables(Tables(spark, data_dir), str(tmp_path))
        return load.monthly_table(spark, str(tmp_path), "amazon_returns")

    load_returns((date(2026, 1, 5), 1.0), (MONDAY, 1.0))
    table = load_returns((MONDAY, 2.675), (TUESDAY, 1e20), (None, 3.0))
    assert set(table.version.folders) == {"2026-07-01", "none"}
    assert collect_rows(table.read(["2026-07-01"]), "refunded_amount") == [
        (2.68,),
        (None,),
    ]
    assert dict(table.read().dtypes)["refunded_amount"] == "decimal(18,2)"


@pytest.fixture
def deliver(spark, tmp_path):
    def load_delivery(name, load_date, *lines):
        path = tmp_path / f"{name}.csv"
        header = "id,order_id,request_date,currency,qty,refunded_amount,comments"
        path.write_text("\n".join([header, *lines]))
        return DeliveredReturns(spark, f"{tmp_path}/loaded").load(str(path), load_date)

    return load_delivery


@pytest.mark.parametrize("row_ends", [["\n"], ["\r\n"], ["\n", "\r\n"]])
def test_load_csv_preserves_quoted_line_breaks_with_lf_and_crlf(
    spark, tmp_path, row_ends
):
    texts = ["a\r\nb", "a\rb", "a\nb", "\r\na\r\n", "a\r", "\r", "\n\r\r\n"]
    lines = [
        "first,last",
        *(f'"{text}","{text}"' for text in texts),
        " bare , words ",
        "",
    ]
    for index, line_ending in enumerate(row_ends):
        (tmp_path / f"part {index}.csv").write_bytes(line_ending.join(lines).encode())
    schema = StructType.fromDDL("first string, last string")
    loaded_df = load_csv(spark, str(tmp_path), schema)
    expected = [(text, text, None) for text in texts] + [(" bare ", " words ", None)]
    assert collect_rows(loaded_df, "first last rejection") == sorted(
        expected * len(row_ends)
    )


def test_delivery_upserts_valid_rows_and_rejects_invalid_rows(spark, deliver, tmp_path):
    first_batch = ['1,O1,2026-07-01,,,," a,\n""b"""', "2,O2,2026-07-01,GBP,1,,old"]
    second_batch = [
        "2,O2,2026-07-01,GBP,1,2.675,",
        "3,O3,2026-07-02,EUR,2,1,",
        "4,,2026-07-02,,,,",
    ]
    assert deliver("first", MONDAY, *first_batch) == LoadCounts(
        inserted=2, updated=0, rejected=0
    )
    assert deliver("second", TUESDAY, *second_batch) == LoadCounts(
        inserted=1, updated=1, rejected=1
    )
    assert deliver("second", TUESDAY, *second_batch) == LoadCounts(
        inserted=0, updated=2, rejected=1
    )

    delivered_returns = DeliveredReturns(spark, f"{tmp_path}/loaded")
    assert collect_rows(
        delivered_returns.table.read().drop("order_id", "request_date")
    ) == [
        (1, "UNSPECIFIED", 0, None, ' a,\n"b"', MONDAY, MONDAY),
        (2, "GBP", 1, 2.68, None, MONDAY, TUESDAY),
        (3, "EUR", 2, 1.0, None, TUESDAY, TUESDAY),
    ]
    assert collect_rows(delivered_returns.rejected.read(), "id rejection") == [
        ("4", "order_id is missing")
    ]
    assert delivered_returns.loads.read().count() == 3

    deliver("second", TUESDAY, "4,O4,2026-07-02,,,,")
    assert DeliveredReturns(spark, f"{tmp_path}/loaded").rejected.read().isEmpty()


def test_delivery_with_duplicate_ids_leaves_table_unchanged(spark, deliver, tmp_path):
    deliver("good", MONDAY, "1,O1,2026-07-01,,,,")
    with pytest.raises(InvalidLoadError, match="1 repeated ids"):
        deliver("bad", TUESDAY, "2,O2,2026-07-01,,,,", "2,O3,2026-07-01,,,,")
    assert collect_rows(
        DeliveredReturns(spark, f"{tmp_path}/loaded").table.read(), "id"
    ) == [(1,)]


def test_ad_sync_logs_changes_exactly_once_across_failures_and_reruns(
    spark, data, tmp_path
):
    extracts = make_records(
        "snapshot_date source parent_id record_status bid",
        (date(2026, 7, 1), 1, "C1", "active", Decimal(1)),
        (date(2026, 7, 1), 2, "E1", "running", None),
        (date(2026, 7, 2), 1, "C1", "paused", Decimal(9)),
        (date(2026, 7, 2), 1, "C1", "paused", Decimal(1)),
        (date(2026, 7, 3), 2, "E1", "ended", None),
        (date(2026, 7, 5), 1, "C1", "paused", Decimal("1.5")),
        record_main_type="campaign",
    )
    ppc = Tables(spark, data(ppc=extracts)).ppc

    def make_sync():
        return AdSync(spark, str(tmp_path))

    make_sync().apply(ppc, through=date(2026, 7, 3))
    with failing(VersionedFolder, "commit"):
        make_sync().apply(ppc)
    assert make_sync().change_log().count() == 1
    make_sync().apply(ppc)
    make_sync().apply(ppc)

    changes_df = make_sync().change_log().where("detected_at IS NOT NULL")
    assert collect_rows(
        changes_df, "changed_at field old_value new_value bid_change"
    ) == [
        (date(2026, 7, 1), "status", "active", "paused", None),
        (date(2026, 7, 4), "bid", "1.00", "1.50", 0.5),
    ]
    assert collect_rows(make_sync().state(), "parent_id record_status") == [
        ("C1", "paused"),
        ("E1", "ended"),
    ]


def test_incremental_ad_sync_matches_full_sync(spark, awkward_dir, tmp_path):
    sync = AdSync(spark, str(tmp_path))
    for end_date in (date(2026, 4, 7), date(2026, 6, 15), date(2026, 6, 16), None):
        sync.apply(Tables(spark, awkward_dir).ppc, end_date)
    changes_df = sync.change_log().drop("detected_at")
    sql = plain_sql.statement("ad_entity_changes")
    assert_matches_sql(changes_df.columns, changes_df.collect(), awkward_dir, sql)


@pytest.mark.parametrize("offered", ["ppc_etl_id = {}", "ppc_etl_id <= {}"])
def test_late_and_split_ad_extracts_match_single_run_change_log(
    spark, data, tmp_path, offered
):
    extracts_in_arrival_order = make_records(
        "snapshot_date record_status bid",
        (date(2026, 7, 1), "active", Decimal(1)),
        (date(2026, 7, 3), "active", Decimal(2)),
        (date(2026, 7, 2), "paused", Decimal(1)),
        (date(2026, 7, 2), "paused", Decimal(2)),
        source=1,
        record_main_type="campaign",
    )
    ppc = Tables(spark, data(ppc=extracts_in_arrival_order)).ppc
    for etl_id in range(1, 5):
        sync = AdSync(spark, str(tmp_path))
        previous_changes_df = sync.change_log()
        sync.apply(ppc.where(offered.format(etl_id)))

    assert collect_rows(sync.change_log(), "changed_at field old_value new_value") == [
        (date(2026, 7, 1), "bid", "1.00", "2.00"),
        (date(2026, 7, 1), "status", "active", "paused"),
        (date(2026, 7, 2), "status", "paused", "active"),
    ]
    assert (
        collect_rows(sync.change_log().intersect(previous_changes_df), "field")
        == [("status",)] * 2
    )
    assert collect_rows(sync.state(), "snapshot_date record_status") == [
        (date(2026, 7, 3), "active")
    ]
