"""Query tests on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from marketlens.catalog import QUERIES
from tests.helpers import make_records, collect_rows, stored_frame

MAY = date(2026, 5, 20)
JUNE = date(2026, 6, 20)
JULY = date(2026, 7, 2)
JUNE_NOON = datetime(2026, 6, 20, 12)
JULY_NOON = datetime(2026, 7, 2, 12)

SALE_DEFAULTS = {
    "order_status": "Completed",
    "market_place": "UK",
    "order_sub_source": 7,
    "order_date": JUNE_NOON,
}
AMAZON_SALE_DEFAULTS = {**SALE_DEFAULTS, "source_name": "AMAZON", "source": 1}
AMAZON_AD_DEFAULTS = {
    "source": 1,
    "record_type": "ad",
    "marketplace": "UK",
    "sub_source_id": 7,
    "parent_id": "C1",
    "date": JUNE,
}
AMAZON_LISTING_DEFAULTS = {"which_channel": 1, "market_place": "UK", "sub_source": 7}
CAMPAIGN_DEFAULTS = {
    "source": 1,
    "record_main_type": "campaign",
    "parent_id": "C1",
    "child_id": "0",
}
CAMPAIGNS = make_records(
    "parent_id record_subtype", ("C1", "SP"), ("C2", "SB"), **CAMPAIGN_DEFAULTS
)


@pytest.fixture
def ask(spark):
    """Return a function that runs a catalog query and collects its rows as sorted tuples."""

    def run_query(name, data_dir, columns="*", **params):
        return collect_rows(QUERIES[name](spark, data_dir, **params), columns)

    return run_query


def test_every_sale_and_ledger_entry_gets_one_settlement_status(
    spark, ask, data, tmp_path
):
    order_lines = [
        ("paid", "Completed", 10.0),
        ("open", "Completed", 20.0),
        ("off", "Cancelled", 40.0),
    ]
    ledger_entries = [
        ("paid", "DEBIT", 3.0),
        ("paid", "CREDIT", 1.0),
        ("off", None, 4.0),
    ]
    ledger_entries += [("stray", "DEBIT", 5.0), (None, "DEBIT", 6.0)]
    data_dir = data(
        order_transaction=make_records(
            "order_id order_status order_total",
            *order_lines,
            **SALE_DEFAULTS,
            source_name="EBAY",
        ),
        order_expenses=make_records(
            "order_id booking_entry fee", *ledger_entries, source=2, currency="GBP"
        ),
    )
    review_dir = f"{tmp_path}/review"
    assert ask("settlement_reconciliation", data_dir, output_dir=review_dir) == [
        (2, "matched", "GBP", 1, 1, 10.0, 2, 0.0, 2.0),
        (2, "no_order_id", "GBP", 0, 0, 0.0, 1, 0.0, 6.0),
        (2, "not_completed", "GBP", 1, 0, 0.0, 1, 0.0, -4.0),
        (2, "unknown_order", "GBP", 1, 0, 0.0, 1, 0.0, 5.0),
        (2, "unsettled", "GBP", 1, 1, 20.0, 0, 0.0, 0.0),
    ]
    assert collect_rows(spark.read.parquet(review_dir), "kind id status") == [
        ("entry", 3, "not_completed"),
        ("entry", 4, "unknown_order"),
        ("entry", 5, "no_order_id"),
        ("line", 2, "unsettled"),
    ]


def test_sales_traffic_and_ads_join_without_fan_out(ask, data):
    ads = [("C1", "A", 4, 10), ("C1", "B", 6, 30), ("C2", "A", 99, 99)]
    data_dir = data(
        order_transaction=make_records(
            "asin order_total", ("B1", 60.0), ("B1", 40.0), **AMAZON_SALE_DEFAULTS
        ),
        traffic_data=make_records(
            "ref_id click",
            ("B1", 2),
            ("B1", 3),
            ("B2", 1),
            **AMAZON_LISTING_DEFAULTS,
            date=JUNE,
        ),
        ppc=CAMPAIGNS,
        ppc_performance=make_records(
            "parent_id sku spend sales", *ads, **AMAZON_AD_DEFAULTS, ref_id="B1"
        ),
    )
    metric_columns = (
        "revenue ad_spend paid_revenue organic_revenue acos total_acos blended_roas"
    )
    expected_metrics = (100.0, 10.0, 40.0, 60.0, 25.0, 10.0, 10.0)
    assert ask("full_funnel", data_dir, f"ref_id organic_clicks {metric_columns}") == [
        ("B1", 5, *expected_metrics),
        ("B2", 1, 0.0, 0.0, 0.0, 0.0, None, None, None),
    ]
    assert ask("paid_vs_organic_revenue", data_dir, metric_columns) == [
        expected_metrics
    ]


def test_sku_health_matches_ads_to_order_lines_by_channel_code(ask, data):
    order_lines = [("O1", "B1", "A", 1, 50.0, 3), ("O1", "B1", "B", 1, 30.0, 1)]
    order_lines += [("O2", "B2", "C", None, 9.0, 1)]
    fee = ("O1", 1, "ShipmentEventList", "Commission", -8.0, "GBP")
    data_dir = data(
        order_transaction=make_records(
            "order_id asin sku source order_total quantity",
            *order_lines,
            **AMAZON_SALE_DEFAULTS,
        ),
        order_expenses=make_records(
            "order_id source event charge_type amount currency", fee
        ),
        ppc=CAMPAIGNS,
        ppc_performance=make_records(
            "ref_id spend", ("B1", 2), ("B2", 5), **AMAZON_AD_DEFAULTS
        ),
        inv_final_stock=make_records("sku stock", ("A", 4), ("A", 2)),
    )
    assert ask("sku_health", data_dir) == [
        ("A", "GBP", 50.0, 4.0, 1.0, 45.0, 60.0),
        ("B", "GBP", 30.0, 4.0, 1.0, 25.0, 0.0),
        ("C", "GBP", 9.0, 0.0, 0.0, 9.0, 0.0),
        (None, "GBP", 0.0, 0.0, 5.0, -5.0, None),
    ]


def test_title_resolution_follows_source_priority(ask, data):
    # A question mark between letters marks a corrupted title.
    sources = [
        ("own", 2, True, None, 0),
        ("amazon_uk", 1, False, "UK", 0),
        ("ebay_sibling", 2, False, None, 0),
        ("amazon_any", 1, False, "US", 0),
        ("own_corrupted", 2, True, None, 0),
        ("order_line", None, False, None, None),
        ("flagged", 2, True, None, 1),
    ]
    titles = [name.replace("rr", "r?") for name, *_ in sources]
    listings = [
        (
            str(item) if is_own_listing else "other",
            f"S{item}",
            titles[rank],
            channel,
            marketplace,
            wrong_sku,
        )
        for item in range(8)
        for rank, (_, channel, is_own_listing, marketplace, wrong_sku) in enumerate(
            sources
        )
        if rank >= item
    ]
    order_lines = [
        (str(item), f"S{item}", "order_line" if item <= 5 else " ") for item in range(8)
    ]
    data_dir = data(
        listing_data=make_records(
            "ref_id sku title which_channel market_place wrong_sku", *listings
        ),
        order_transaction=make_records(
            "item_id sku item_title", *order_lines, source_name="EBAY"
        ),
    )
    expected = [
        (str(item), titles[item], name) for item, (name, *_) in enumerate(sources)
    ]
    actual = ask("ebay_title_resolution", data_dir, "item_id title title_source")
    assert actual == [*expected, ("7", None, "none")]


def test_listing_readiness_requires_exactly_one_clean_sku(ask, data):
    listings = make_records(
        "ref_id sku mapped_sku wrong_sku",
        ("mapped", "A_AMX", "A", 0),
        ("mapped", "B", None, None),
        ("suffixed", "A-IDE", "", 0),
        ("torn", "A", "amzn.gr.A_x", 0),
        ("torn", "A", None, 0),
    )
    columns = "ref_id flagged_rows resolved_skus inconsistent_mapping alias_rows suffix_rows ready"
    assert ask("listing_bridge_readiness", data(listing_data=listings), columns) == [
        ("mapped", 1, 1, False, 0, 0, True),
        ("suffixed", 0, 1, False, 0, 1, False),
        ("torn", 0, 2, True, 1, 0, False),
    ]


def test_shopify_traffic_joins_to_variant_stock(ask, data):
    shopify_defaults = {"which_channel": 3, "market_place": "UK", "sub_source": 7}
    merchant_products = [
        {"product_id": "Shopify_GB_1_11"},
        {"product_id": "shopify_gb_2_11_x"},
    ]
    variants = [("11", "A", merchant_products), ("12", "A", None), ("13", "B", None)]
    variant_links = [("1", "11"), ("1", "12"), ("1", "13"), ("2", "0")]
    data_dir = data(
        traffic_data=make_records(
            "ref_id click", ("1", 2), ("1", 3), ("2", 1), **shopify_defaults, date=JUNE
        ),
        listing_data=make_records(
            "ref_id sku merchant_products",
            *variants,
            **shopify_defaults,
            wrong_sku=0,
            is_parent=0,
        ),
        ppc_performance=make_records(
            "ref_id sku", *variant_links, source=3, record_type="product"
        ),
        inv_final_stock=make_records(
            "sku warehouse_location stock",
            ("A", "UK", 4),
            ("B", "UK", 2),
            ("B", "US", 50),
        ),
    )
    columns = "product_id clicks variant_count stock unresolved"
    actual = ask("shopify_product_stock", data_dir, columns)
    assert actual == [("1", 5, 3, 6, False), ("2", 1, 0, 0, True)]


def test_watchlists_flag_worsening_ranks_and_high_returns(ask, data):
    ranks = [(date(2026, 6, 5), "B1", 100), (JUNE, "B1", 121)]
    ranks += [(date(2026, 6, 5), "B2", 100), (JUNE, "B2", 120)]
    data_dir = data(
        traffic_data=make_records("date ref_id bsr", *ranks, **AMAZON_LISTING_DEFAULTS),
        order_transaction=make_records(
            "asin quantity", ("B1", 20), ("B2", 10), **AMAZON_SALE_DEFAULTS
        ),
        amazon_returns=make_records(
            "asin", ("B1",), ("B2",), request_date=JUNE, market_place="UK", sub_source=7
        ),
    )
    assert ask("gate_watchlists", data_dir, "asin watchlist figure") == [
        ("B1", "worsening_rank", 21.0),
        ("B2", "high_returns", 10.0),
    ]


def test_store_ad_performance_uses_latest_bidding_strategy(ask, data):
    ppc = make_records(
        "record_subtype bidding_strategy",
        ("SP", "old"),
        ("SP", "new"),
        **CAMPAIGN_DEFAULTS,
    )
    ads = [
        ("C1", "north", JUNE, 1, 4),
        ("C1", "north", JULY, 1, 4),
        ("C1", "north", MAY, 50, 0),
    ]
    ads += [("lost", "north_de", JUNE, 3, 0)]
    metrics = make_records(
        "parent_id ss_name date spend sales", *ads, **AMAZON_AD_DEFAULTS
    )
    data_dir = data(ppc=ppc, ppc_performance=metrics)
    columns = "ss_name bidding_strategy campaign_count spend acos"
    assert ask("store_ad_performance", data_dir, columns) == [
        ("north", "new", 1, 2.0, 25.0),
        ("north_de", None, 1, 3.0, None),
    ]
    filters = {"end": JULY, "source": 1, "store": "north"}
    assert ask("campaign_performance", data_dir, "campaign_id spend", **filters) == [
        ("C1", 51.0)
    ]
    with pytest.raises(ValueError, match="ambiguous"):
        ask("store_ad_performance", data_dir, store="north")


def test_aggregates_spend_by_auto_targeting_term_and_shopping_account(ask, data):
    terms = [("C1", "close-match", 1), ("C2", "close-match", 2), ("C1", "lamp", 50)]
    term_defaults = {
        **AMAZON_AD_DEFAULTS,
        "record_type": "search_term",
        "term": "desk lamp",
        "date": MAY,
    }
    product_defaults = {
        **AMAZON_AD_DEFAULTS,
        "source": 3,
        "record_type": "product",
        "date": MAY,
    }
    merchant_products = make_records(
        "product_id lan customer_name is_active",
        ("P1", "en", "open", 1),
        ("P1", "de", "open", 1),
        ("P2", "en", "open", 1),
        ("P3", "en", "closed", 0),
    )
    data_dir = data(
        ppc_performance=make_records(
            "parent_id keyword_text spend", *terms, **term_defaults
        )
        + make_records(
            "record_id spend", ("p1", 1), ("p2", 4), ("p3", 50), **product_defaults
        ),
        listing_data=[{"which_channel": 3, "merchant_products": merchant_products}],
    )
    actual = ask("auto_targeting_terms", data_dir, "expression term spend")
    assert actual == [("close-match", "desk lamp", 3.0)]
    actual = ask(
        "shopping_account_performance", data_dir, "customer_name product_count spend"
    )
    assert actual == [("open", 2, 5.0)]


def test_ad_change_history_automation_history_and_lookback_metrics(ask, data):
    def make_automation_log(new_value, day=10):
        action = ("bid", datetime(2026, 7, day, 9), "1.00", new_value, "0")
        return make_records(
            "action_type action_datetime old_value new_value applied_by", action
        )

    ppc = make_records(
        "snapshot_date record_name bid automation_log",
        (MAY, "Old", 9, None),
        (JUNE, "Old", 1, make_automation_log("7", day=6)),
        (date(2026, 7, 11), "Old", 2, make_automation_log("3")),
        (date(2026, 7, 15), "New", 4, make_automation_log("2.005")),
        **CAMPAIGN_DEFAULTS,
    )
    daily_spend = [(7, 10, 1), (7, 9, 2), (7, 3, 4), (7, 2, 8), (6, 10, 16), (6, 9, 32)]
    spend_rows = [
        (date(2026, month, day), Decimal(spend)) for month, day, spend in daily_spend
    ]
    data_dir = data(
        ppc=ppc,
        ppc_performance=make_records(
            "date spend", *spend_rows, **AMAZON_AD_DEFAULTS, child_id="G"
        ),
    )
    changes = ask(
        "ad_change_history", data_dir, "changed_at old_value bid_change campaign_name"
    )
    assert changes == [(date(2026, 7, 10), "1.00", 1.0, "New")]
    actions = ask(
        "ad_automation_history",
        data_dir,
        "new_value value_change automated campaign_name",
    )
    assert actions == [("2.005", 1.01, True, "New")]
    assert ask("ad_action_context", data_dir, "spend_30d spend_7d clicks_7d") == [
        (30.0, 6.0, 0)
    ]


def test_ebay_message_joins_to_all_orders_matching_buyer_and_item(ask, data):
    messages = [(1, "O1", None, None), (1, "lost", None, None), (2, None, "ann", "10")]
    order_lines = [
        ("O1", "10", 5.0),
        ("O1", "11", 2.0),
        ("O2", "10", 3.0),
        ("O3", "11", 9.0),
    ]
    listings = [("Lamp", 0), ("", 0), ("A flagged lamp", 1)]
    data_dir = data(
        support_messages=make_records("source order_id sender_id item_id", *messages),
        order_transaction=make_records("order_id item_id order_total", *order_lines),
        order_shipping_billing_detail=make_records(
            "order_id", ("O1",), ("O2",), ("O3",), ebay_buyer_id="ann"
        ),
        listing_data=make_records(
            "title wrong_sku", *listings, which_channel=2, ref_id="10"
        ),
    )
    assert ask(
        "message_order_context", data_dir, "id order_id order_value listing_title"
    ) == [
        (1, "O1", 7.0, None),
        (2, None, None, None),
        (3, "O1", 7.0, "Lamp"),
        (3, "O2", 3.0, "Lamp"),
    ]


def test_message_lookup_deduplicates_requests_and_sorts_per_key_type(
    spark, ask, data, tmp_path
):
    messages = [(1, JULY_NOON), (1, None), (1, JUNE_NOON), (2, JUNE_NOON)]
    data_dir = data(
        support_messages=make_records(
            "source date", *messages, order_id="O1", asin="B1"
        )
    )
    lookup_keys = [
        ("order", "O1"),
        ("order", "O1"),
        ("asin", "B1"),
        ("id", "2:4"),
        ("id", "2:1"),
    ]
    (path,) = stored_frame(
        spark, tmp_path, "key_type string, key string", lookup_keys
    ).inputFiles()
    actual = ask("message_lookup", data_dir, "key_type position id", requests=path)
    assert [(key_type, id_) for key_type, _, id_ in actual] == [
        *[("asin", id_) for id_ in (2, 1, 3)],
        ("id", 4),
        *[("order", id_) for id_ in (3, 1, 2)],
    ]


def test_ebay_backlog_threads_and_tag_samples(ask, data):
    messages = make_records(
        "date folder_id read_status sender_id receiver_id tag_name message_content",
        (JULY_NOON, 0, 2, "ann", None, "late", '"Still\\nwaiting"'),
        (JUNE_NOON, 0, 2, "ann", None, "late", "Hello"),
        (datetime(2026, 6, 21), 1, 2, "7", "ann", None, "Sorry"),
        (JUNE_NOON, 0, 1, "bo", None, None, "Thanks"),
        source=2,
    )
    data_dir = data(support_messages=messages)
    assert ask("ebay_inbox_backlog", data_dir, "position id") == [(1, 2), (2, 1)]
    positions = ask("message_thread_positions", data_dir, "party position id")
    assert positions == [("ann", 1, 2), ("ann", 2, 3), ("ann", 3, 1), ("bo", 1, 4)]
    assert ask("message_tag_samples", data_dir, "id body", k=1) == [
        (1, "Still\nwaiting")
    ]


def test_log_payloads_with_duplicate_json_keys_are_parsed_and_searchable(
    spark, ask, data, tmp_path
):
    logs = make_records(
        "action user_id data",
        ("root_cause_confirmed", 5, '{"message_row_id":1,"n":"a","n":"b"}'),
        (
            "phrase_added",
            6,
            '{"phrase":"Carrier delay","send_type":4,"x":{"n":1,"n":2}}',
        ),
    )
    message = {"source": 1, "root_cause": "Carrier delay"}
    data_dir = data(message_app_logs=logs, support_messages=[message])
    assert ask("root_cause_status", data_dir, "confirmed") == [(True,)]
    assert ask("root_cause_breakdown", data_dir, "category") == [("Carrier delay",)]
    assert ask("phrase_dictionary", data_dir, "phrase added_by") == [
        ("Carrier delay", 6)
    ]
    staff_df = stored_frame(
        spark, tmp_path, "user_id long, user_name string", [(6, "Bo")]
    )
    actual = ask(
        "support_log_search", data_dir, "id user_name", staff=staff_df.inputFiles()[0]
    )
    assert actual == [(2, "Bo")]


def test_most_returned_ranking_and_ebay_return_listing(ask, data):
    amazon_returns = make_records(
        "sku refunded_amount", ("dear", 900.0), ("often", None), ("often", None)
    )
    ebay_returns = make_records(
        "order_id request_date res_his_order seller_refund_amount",
        ("O1", JULY_NOON, 0, 900.0),
        ("O1", JULY_NOON, 1, 900.0),
        ("O2", JUNE_NOON, 0, 0.125),
        ("O2", JUNE_NOON, 0, None),
        ("O3", None, 0, 1.0),
    )
    data_dir = data(amazon_returns=amazon_returns, ebay_returns=ebay_returns)
    assert ask(
        "most_returned", data_dir, "sku order_id return_count total_refunded", k=1
    ) == [
        ("often", None, 2, None),
        (None, "O2", 2, 0.13),
    ]
    assert ask("ebay_return_listing", data_dir, "position id") == [
        (1, 1),
        (2, 4),
        (3, 3),
        (4, 5),
    ]
    june_returns = ask(
        "ebay_return_listing", data_dir, "position id", start=JUNE, end=JULY
    )
    assert june_returns == [(1, 4), (2, 3)]
