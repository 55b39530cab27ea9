"""Test the returns reports against hand-calculated results. The run date is 2026-07-14."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from marketlens.plans.quality import queries as quality
from marketlens.plans.returns import queries
from marketlens.plans.returns.bridge import UNATTRIBUTED_SKU
from tests.helpers import make_records, collect_rows

JULY = date(2026, 7, 1)
BAD_DESCRIPTION = "AMZ-PG-BAD-DESC"


@pytest.fixture
def ebay(data):
    """Write eBay test data and return its directory.

    Covers a multi-item order, a variation listing with a duplicate order line, a history row
    and a return with no matching order.
    """
    order_lines = [("O1", "10", "A"), ("O1", "11", "B"), ("O4", "10", "A")]
    order_lines += [("O2", "20", sku) for sku in "CDEE"]
    returns = make_records(
        "order_id item_id res_his_order request_date reason return_qty seller_refund_amount",
        ("O1", 10, 0, datetime(2026, 7, 1, 9), "WRONG_SIZE", 1, 30.0),
        ("O1", 10, 1, datetime(2026, 7, 2, 9), "WRONG_SIZE", 1, 30.0),
        ("O2", 20, 0, datetime(2026, 6, 1, 9), "NOT_AS_DESCRIBED", 2, 10.0),
        ("O3", 30, 0, datetime(2026, 4, 14), "DEFECTIVE_ITEM", 1, 5.0),
        ("O4", 10, 0, datetime(2026, 4, 13, 23, 59, 59), "WRONG_SIZE", 1, 99.0),
        ("O4", 10, 0, datetime(2026, 5, 1, 9), "WRONG_SIZE", 1, None),
        seller_currency="GBP",
        comments="too small",
    )
    returns[-1]["seller_currency"] = None
    return data(
        order_transaction=make_records("order_id item_id sku", *order_lines),
        ebay_returns=returns,
    )


def test_ebay_reasons_exclude_history_rows_and_group_by_currency(spark, ebay):
    report_df = queries.ebay_return_reasons(spark, ebay)
    assert collect_rows(
        report_df, "ccy rank reason pct_of_count total_refunded last_return"
    ) == [
        ("GBP", 1, "WRONG_SIZE", 33.3, 30.0, "2026-07-01"),
        ("GBP", 2, "NOT_AS_DESCRIBED", 33.3, 10.0, "2026-06-01"),
        ("GBP", 3, "DEFECTIVE_ITEM", 33.3, 5.0, "2026-04-14"),
        ("UNSPECIFIED", 1, "WRONG_SIZE", 100.0, 0.0, "2026-05-01"),
    ]


def test_ebay_refunds_are_allocated_to_variations_not_other_order_items(
    any_spark, ebay
):
    report_df = queries.ebay_return_skus(any_spark, ebay)
    assert collect_rows(report_df, "ccy rank sku total_refunded units is_top3") == [
        ("GBP", 1, "A", 30.0, 1.0, True),
        ("GBP", 2, UNATTRIBUTED_SKU, 5.0, 1.0, True),
        ("GBP", 3, "C", 3.33, 0.7, True),
        ("GBP", 4, "D", 3.33, 0.7, False),
        ("GBP", 5, "E", 3.33, 0.7, False),
        ("UNSPECIFIED", 1, "A", 0.0, 1.0, True),
    ]


def test_mismatch_is_fully_attributed_to_first_sku(spark, ebay):
    candidates_df = queries.ebay_mismatch_candidates(spark, ebay)
    assert collect_rows(candidates_df, "sku nad_refund listing_link") == [
        ("C", 10.0, "https://ebay.example/itm/20")
    ]


def test_buyer_comments_are_filtered_by_sku_before_limit(spark, ebay):
    comments_df = queries.ebay_buyer_comments(spark, ebay, sku="C", limit=1)
    assert collect_rows(comments_df, "id rank") == [(3, 1)]


def test_quality_checks_report_join_fan_out_and_rounding_difference(spark, ebay):
    assert collect_rows(quality.join_inflation_guard(spark, ebay))[0] == (
        "GBP",
        45.0,
        105.0,
        60.0,
        2,
    )
    reconciliation_rows = collect_rows(quality.report_reconciliation(spark, ebay))
    assert (
        "ebay_return_skus",
        "GBP",
        5,
        44.99,
        45.0,
        -0.01,
        True,
    ) in reconciliation_rows


def test_fingerprints_ignore_row_order_and_detect_additional_return(spark, ebay):
    fingerprint_rows = collect_rows(
        quality.report_fingerprint(spark, ebay), "same_as_first run_name report ccy"
    )
    assert len(fingerprint_rows) == 12
    assert [row[1:] for row in fingerprint_rows if not row[0]] == [
        ("day_before", "ebay_return_reasons", "GBP"),
        ("day_before", "ebay_return_skus", "GBP"),
    ]


def test_amazon_reports_strip_reason_prefix_and_break_ties_alphabetically(spark, data):
    returns = make_records(
        "sku asin reason market_place",
        ("A", "B1", "CR-DEFECTIVE", "UK"),
        ("A", "B1", "DEFECTIVE", "Ireland"),
        ("A", "B1", "UNWANTED", None),
        ("A", "B1", "UNWANTED", None),
        ("A", None, "UNWANTED", None),
        (None, "B1", "DEFECTIVE", "UK"),
        request_date=JULY,
    )
    data_dir = data(amazon_returns=returns)
    reasons_df = queries.amazon_return_reasons(spark, data_dir)
    assert collect_rows(reasons_df, "reason return_count rank") == [
        ("DEFECTIVE", 3, 1),
        ("UNWANTED", 3, 2),
    ]
    skus_df = queries.amazon_return_skus(spark, data_dir)
    assert collect_rows(skus_df, "asin return_count top_reason marketplace") == [
        ("B1", 4, "DEFECTIVE", "Ireland"),
        (None, 1, None, None),
    ]


def test_listing_context_prefers_highest_priced_valid_variant(spark, data):
    listings = make_records(
        "wrong_sku is_child price title",
        (1, 1, 99.0, "flagged"),
        (0, 0, 50.0, "parent"),
        (0, 1, None, "unpriced"),
        (0, 1, 5.0, "cheap"),
        (0, 1, 9.0, "chosen"),
        ref_id="B1",
        which_channel=1,
        market_place="UK",
    )
    returns = make_records(
        "reason",
        (BAD_DESCRIPTION,),
        (f"CR-{BAD_DESCRIPTION}",),
        asin="B1",
        market_place="UK",
    )
    data_dir = data(
        listing_data=listings,
        amazon_returns=[{**row, "request_date": JULY} for row in returns],
    )
    candidates_df = queries.amazon_mismatch_candidates(spark, data_dir)
    assert collect_rows(candidates_df, "title total_returns nad_count pct_nad") == [
        ("chosen", 2, 1, 50.0)
    ]


def test_refund_ledger_sums_charges_by_prefix_once_per_item(spark, data):
    item_key = {"order_id": "O1", "item_id": 1}
    postings = make_records(
        "charge_type amount",
        ("Principal|0", -10.0),
        ("Principal|1", -5.0),
        ("Tax", -3.0),
        ("Commission", 2.0),
        ("RefundCommission", -0.4),
        (None, -1.0),
        source=1,
        event="RefundEventList",
        **item_key,
    )
    data_dir = data(
        amazon_returns=[item_key, item_key, {"order_id": "O2"}], order_expenses=postings
    )
    columns = "return_count principal commission refund_fee net_total refunded_to_buyer"
    posted_row = (2, -15.0, 2.0, -0.4, -17.4, 18.0)
    assert collect_rows(queries.amazon_refund_ledger(spark, data_dir), columns) == [
        (1, *[0.0] * 5),
        posted_row,
    ]
    assert collect_rows(
        queries.amazon_refund_ledger(spark, data_dir, False), columns
    ) == [posted_row]


def test_partial_refunds_are_aggregated_per_order(spark, data):
    amounts = [(-1.43,), (-6.89,), (-71.68,)]
    data_dir = data(
        order_expenses=make_records(
            "amount", *amounts, source=3, type="refund", test=0, order_id="O1"
        ),
        order_transaction=make_records("order_total", (60.0,), (40.0,), order_id="O1"),
    )
    orders_df = queries.shopify_refunds_per_order(spark, data_dir)
    assert collect_rows(
        orders_df, "refund_events total_refunded order_value refunded_pct"
    ) == [(3, 80.0, 100.0, 80.0)]


def test_breakdown_writes_one_detail_row_per_return(spark, ebay, tmp_path):
    queries.returns_breakdown(spark, ebay, output_dir=f"{tmp_path}/details")
    details_df = spark.read.parquet(f"{tmp_path}/details")
    assert collect_rows(details_df, "id sku") == [
        (1, "A"),
        (3, "C"),
        (4, None),
        (6, "A"),
    ]
    assert {"order_date", "owner", "category_name"} <= set(details_df.columns)


@pytest.mark.parametrize("ccy", [None, "", ["GBP", "EUR"], "GBP,EUR"])
def test_export_requires_exactly_one_currency(spark, empty_dir, ccy):
    with pytest.raises(ValueError, match="exactly one currency"):
        queries.filtered_report_export(spark, empty_dir, ccy=ccy)
