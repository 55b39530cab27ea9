"""Test sales, listing, stock, advertising, traffic and support queries on hand-computed cases."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from marketlens.catalog import QUERIES
from marketlens.plain_sql import statement
from marketlens.plans.messages import tool_log
from marketlens.plans.sales import lines, revenue
from marketlens.plans.traffic.segments import get_last_complete_period
from marketlens.sources.stored_table import StoredTable
from marketlens.sources.tables import Tables
from tests.helpers import assert_matches_sql, make_records, collect_rows

SALE_DEFAULTS = {
    "order_status": "Completed",
    "market_place": "UK",
    "source_name": "AMAZON",
}
LISTING_DEFAULTS = {"which_channel": 1, "market_place": "UK", "sub_source": 301}
AD_DEFAULTS = {"source": 1, "marketplace": "UK", "sub_source_id": 301}
CAMPAIGN_DEFAULTS = {"source": 1, "record_main_type": "campaign"}


@pytest.fixture
def query(spark):
    return lambda name, input_dir, **params: QUERIES[name](spark, input_dir, **params)


def test_carrier_charge_is_counted_once_per_order_even_when_amounts_are_equal(
    query, data
):
    input_dir = data(
        order_transaction=make_records(
            "order_id", ("O1",), ("O1",), ("O2",), **SALE_DEFAULTS
        ),
        order_shipping_billing_detail=make_records(
            "order_id", ("O1",), ("O2",), carrier_charge=2.5
        ),
    )
    assert collect_rows(
        query("carrier_cost", input_dir), "order_count total_charge"
    ) == [(2, 5.0)]


def test_month_to_date_is_compared_with_same_days_of_previous_month(query, data):
    sales = [
        (datetime(2026, 2, 28), 1),
        (datetime(2026, 3, 1), 4),
        (datetime(2026, 3, 31), 9),
    ]
    input_dir = data(
        order_transaction=make_records(
            "order_date order_total", *sales, **SALE_DEFAULTS
        )
    )
    comparison_df = query(
        "owner_sales_comparison", input_dir, run_date=date(2026, 3, 31)
    )
    assert collect_rows(comparison_df, "period current_revenue previous_revenue") == [
        ("last_month", 1.0, 0.0),
        ("month_to_date", 4.0, 1.0),
    ]


def test_sales_scope_filters_and_argument_validation(spark, data):
    sales = make_records(
        "order_id fba_sales", ("O1", True), ("O1", False), ("O2", None), **SALE_DEFAULTS
    )
    transactions_df = Tables(spark, data(order_transaction=sales)).order_transaction
    assert collect_rows(
        lines.filter_by_scope(transactions_df, fulfilled_by="FBM"), "order_item_info"
    ) == [(2,), (3,)]
    orders_df = transactions_df.select("order_id").distinct()
    assert lines.with_order_context(orders_df, transactions_df).count() == 2
    assert (
        lines.with_order_context(orders_df, transactions_df, per_line=True).count() == 3
    )
    with pytest.raises(ValueError, match="source_name"):
        lines.filter_by_scope(transactions_df, store="quillmere")
    with pytest.raises(ValueError, match="market_place"):
        revenue.summarize_sales(transactions_df, ["owner"])


def test_sku_cleaning_matches_sql_for_all_short_fragment_combinations(query, data):
    fragments = ["", "a1", "_", "-", " ", "\t", "CA", "IDE"]
    raw_skus = {"".join(combination) for combination in product(fragments, repeat=5)}
    input_dir = data(listing_data=make_records("sku", *zip(raw_skus), wrong_sku=0))
    cleaned_df = query("sku_cleaning", input_dir)
    assert_matches_sql(
        cleaned_df.columns, cleaned_df.collect(), input_dir, statement("sku_cleaning")
    )


def test_sku_verification_assigns_each_status_and_applies_overrides(
    query, data, tmp_path
):
    listed_skus = ["A1", "A1_AMX", "B2-JK_AMZ", "amzn.gr.A1", "LOST", "ODD"]
    input_dir = data(
        listing_data=make_records("sku", *zip(listed_skus), wrong_sku=0),
        inv_final_stock=make_records(
            "sku", ("A1",), ("B2",), ("B2-JK",), ("amzn.gr.A1",)
        ),
    )
    (tmp_path / "overrides.csv").write_text("resolved_sku,base_sku\nODD,A1\n")
    assert collect_rows(
        query("sku_verification", input_dir, overrides_csv=f"{tmp_path}/overrides.csv")
    ) == [
        ("A1", "A1", "exact", 1),
        ("A1_AMX", "A1", "cleaned", 1),
        ("B2-JK_AMZ", "B2-JK", "ambiguous", 2),
        ("LOST", None, "unmatched", 0),
        ("ODD", "A1", "override", 0),
        ("amzn.gr.A1", None, "alias", 0),
    ]


def test_ad_spend_is_not_summed_across_grains_or_ebay_strategies(query, data):
    campaigns = [("C1", "Lamps", "ON_SITE"), ("C2", "Rugs | Mats", "COST_PER_SALE")]
    metrics = [("C1", "campaign"), ("C2", "campaign"), ("C2", "ad")]
    ebay_defaults = {**CAMPAIGN_DEFAULTS, "source": 2}
    input_dir = data(
        ppc=make_records(
            "parent_id record_name record_subtype", *campaigns, **ebay_defaults
        ),
        ppc_performance=make_records(
            "parent_id record_type", *metrics, source=2, spend=Decimal(3)
        ),
    )
    expected = [("Advanced (CPC)", 3.0), ("Standard (CPS)", 3.0)]
    assert (
        collect_rows(query("ad_platform_performance", input_dir), "strategy spend")
        == expected
    )
    cps_df = query("ad_platform_performance", input_dir, strategy="CPS")
    assert collect_rows(cps_df, "strategy spend") == expected[1:]
    for campaign_filter, expected_id in (
        ("Lamps | Other", "C1"),
        ("Rugs | Mats", "C2"),
    ):
        filtered_df = query("campaign_performance", input_dir, campaign=campaign_filter)
        assert collect_rows(filtered_df, "campaign_id") == [(expected_id,)]


def test_activation_impact_uses_eight_day_window(query, data):
    snapshots = [(date(2026, 7, 1), "paused"), (date(2026, 7, 3), "active")]
    daily_clicks = [(date(2026, 7, day), 1) for day in (1, 2, 9, 9, 10)]
    input_dir = data(
        ppc=make_records(
            "snapshot_date record_status",
            *snapshots,
            parent_id="C1",
            **CAMPAIGN_DEFAULTS,
        ),
        ppc_performance=make_records(
            "date clicks", *daily_clicks, source=1, parent_id="C1", record_type="ad"
        ),
    )
    impact_df = query("campaign_activation_impact", input_dir)
    assert collect_rows(impact_df, "changed_at days_with_data clicks") == [
        (date(2026, 7, 2), 2, 3)
    ]


def test_segment_rerun_overwrites_only_recomputed_periods(query, data, tmp_path):
    def run_segmentation(*traffic_rows):
        input_dir = data(
            traffic_data=make_records(
                "date ref_id impression click", *traffic_rows, **LISTING_DEFAULTS
            )
        )
        stored_df = query("listing_segments", input_dir, output_dir=str(tmp_path))
        return collect_rows(stored_df, "period_start ref_id segment")

    first_start = date(2026, 6, 1)
    second_start = date(2026, 6, 15)
    run_segmentation((first_start, "B1", 1, 1), (second_start, "B9", 1, 1))
    out_of_period_row = (date(2026, 6, 29), "B3", 99, 99)
    assert run_segmentation(
        (second_start, "B1", 9, 9), (date(2026, 6, 28), "B2", 1, 9), out_of_period_row
    ) == [
        (first_start, "B1", "LLL"),
        (second_start, "B1", "HLL"),
        (second_start, "B2", "LLL"),
    ]


@pytest.mark.parametrize(
    ("run_day", "start"), [(14, "06-15"), (15, "07-01"), (29, "07-15")]
)
def test_gates_use_last_complete_period(run_day, start):
    assert get_last_complete_period(date(2026, 7, run_day)).start == date.fromisoformat(
        f"2026-{start}"
    )


def test_each_gate_fails_just_past_its_threshold(spark, query, data, tmp_path):
    passing_row = {
        "query_impression": 1000,
        "session_count": 85,
        "bsr": 120,
        "impression": 100,
    }
    passing_row |= {
        "click": 10,
        "conversion": Decimal(1),
        "date": date(2026, 6, 20),
        **LISTING_DEFAULTS,
    }
    overrides_by_gate = {
        "G0": {},
        "G1": {"query_impression": 999},
        "G2": {"session_count": 84},
        "G3": {"impression": 101},
        "G4": {"conversion": Decimal("0.99")},
        "G4.5": {},
        "G5": {"bsr": 121},
        "none": {},
    }
    previous_period_row = {
        **passing_row,
        "date": date(2026, 6, 2),
        "session_count": 100,
        "bsr": 100,
    }
    sale = {
        **SALE_DEFAULTS,
        "order_sub_source": 301,
        "order_date": datetime(2026, 6, 20),
    }
    refund = {
        "market_place": "UK",
        "sub_source": 301,
        "request_date": date(2026, 6, 21),
    }
    listing = {**LISTING_DEFAULTS, "wrong_sku": 0, "status": "active"}
    input_dir = data(
        traffic_data=[
            {**passing_row, **overrides, "ref_id": asin}
            for asin, overrides in overrides_by_gate.items()
        ]
        + make_records("ref_id", *zip(overrides_by_gate), **previous_period_row),
        listing_data=[
            {**listing, "ref_id": asin, "quantity": int(asin != "G0")}
            for asin in overrides_by_gate
        ],
        order_transaction=make_records(
            "asin quantity", ("G4.5", 19), ("none", 20), **sale
        ),
        amazon_returns=make_records("asin", ("G4.5",), ("none",), **refund),
    )
    failed_gate_by_asin = dict(
        collect_rows(
            query("listing_gates", input_dir, output_dir=str(tmp_path)), "asin gate"
        )
    )
    assert failed_gate_by_asin == {
        **{gate: gate for gate in overrides_by_gate},
        "none": None,
    }

    stored_df = StoredTable(spark, str(tmp_path), "period", "period_start").read()
    passed_gates = json.loads(stored_df.where("asin = 'G2'").first().results)
    assert [gate["gate_id"] for gate in passed_gates] == ["G0", "G1"]


def test_ebay_thread_groups_inbound_and_outbound_messages_and_lists_latest_twelve(
    query, data
):
    # The conversation is synthetic.
    messages = [(0, "ann", None), (1, "411", "ann")] * 7
    input_dir = data(
        support_messages=make_records(
            "folder_id sender_id receiver_id", *messages, source=2
        )
    )
    threads_df = query("message_threads", input_dir)
    assert collect_rows(threads_df, "party message_count message_ids") == [
        ("ann", 14, list(range(3, 15)))
    ]


def test_root_cause_confirmation_requires_valid_payload_and_matching_or_null_channel(
    query, data
):
    # The payloads are synthetic.
    logs = make_records(
        "source date data",
        (1, date(2026, 7, 2), '{"message_row_id": 5}'),
        (1, date(2026, 7, 1), '{"message_row_id": "5"}'),
        (2, date(2026, 7, 1), '{"message_row_id": 5'),
        (None, None, '{"message_row_id": 6}'),
        action="root_cause_confirmed",
    )
    messages = make_records("source id", (1, 5), (2, 5), (3, 6), root_cause="Late")
    status_df = query(
        "root_cause_status", data(message_app_logs=logs, support_messages=messages)
    )
    assert collect_rows(status_df, "source confirmed confirmed_at") == [
        (1, True, date(2026, 7, 1)),
        (2, False, None),
        (3, True, None),
    ]


def test_phrase_filters_and_user_name_lookup(spark, query, data):
    entries = [
        (date(2026, 7, day), day, text) for day, text in ((1, "Late"), (2, "Lost"))
    ]
    log_rows = [
        (*entry[:2], json.dumps({"phrase": entry[2], "send_type": 4}))
        for entry in entries
    ]
    input_dir = data(
        message_app_logs=make_records(
            "date user_id data", *log_rows, action="phrase_added"
        ),
        order_transaction=make_records("user_id user_name", (1, "Ann"), (1, "ann")),
    )
    for filters in ({"added_by": 2}, {"added_since": date(2026, 7, 2)}, {"term": "OS"}):
        assert collect_rows(
            query("phrase_dictionary", input_dir, **filters), "phrase"
        ) == [("Lost",)]
    tables = Tables(spark, input_dir)
    authors_df = tool_log.with_user_name(
        tables.message_app_logs, tables.order_transaction
    )
    assert collect_rows(authors_df, "user_id user_name") == [(1, "Ann"), (2, None)]
