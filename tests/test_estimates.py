"""Test approximate aggregations against exact results and models against held-out data."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, datetime

import pytest

from marketlens import plain_sql
from marketlens.models.queries import message_tag_model, missing_refund_estimate
from marketlens.plans.returns.queries import approx_refund_percentiles
from marketlens.plans.sales.queries import approx_monthly_reach
from tests.helpers import sort_rows, make_records, collect_rows, run_sql

MAY, JULY = date(2026, 5, 4), date(2026, 7, 1)


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_reach_is_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    _, exact_rows = run_sql(input_dir, plain_sql.statement("exact_monthly_reach"))
    assert collect_rows(approx_monthly_reach(spark, input_dir)) == [
        (*row[:3], *[pytest.approx(count, rel=0.05, abs=2) for count in row[3:]])
        for row in sort_rows(exact_rows)
    ]


def test_approx_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, data
):
    rng = random.Random(5)
    amounts = {
        reason: sorted(round(rng.lognormvariate(3, 1), 2) for _ in range(size))
        for reason, size in (("many", 60_000), ("few", 7), (None, 1))
    }
    returns = [
        (reason, amount) for reason in amounts for amount in [*amounts[reason], None]
    ]
    rng.shuffle(returns)
    input_dir = data(amazon_returns=make_records("reason refunded_amount", *returns))
    percentiles_df = approx_refund_percentiles(spark, input_dir)
    rows = collect_rows(percentiles_df, "reason refund_count largest p50 p90 p99")
    assert len(rows) == len(amounts)
    for reason, n, max_amount, *estimates in rows:
        assert (n, max_amount) == (len(amounts[reason]), amounts[reason][-1])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = math.ceil((q + 0.005) * n)
            assert estimate in amounts[reason][min_rank - 1 : max_rank]


def test_tag_model_outperforms_majority_class_baseline(spark, large_sample_dir):
    _, [(majority_tag,)] = run_sql(
        large_sample_dir,
        "SELECT mode(tag_name) FROM support_messages WHERE date < '2026-06-01'",
    )
    predictions = message_tag_model(spark, large_sample_dir).collect()
    held_out = [row for row in predictions if row.tag_name]
    accuracy = statistics.mean(row.predicted_tag == row.tag_name for row in held_out)
    assert (
        accuracy
        > statistics.mean(row.tag_name == majority_tag for row in held_out) + 0.3
    )
    assert all(row.predicted_tag and 0 <= row.confidence <= 1 for row in predictions)

    by_confidence = sorted(held_out, key=lambda row: row.confidence)
    is_correct = [row.predicted_tag == row.tag_name for row in by_confidence]
    assert sum(is_correct[:100]) < sum(is_correct[-100:])


def test_tag_model_predicts_from_decoded_text_only(spark, data):
    # The messages are synthetic.
    train_date = datetime(2026, 5, 1)
    test_date = datetime(2026, 7, 1)
    messages = make_records(
        "source date tag_name message_content",
        (1, train_date, "delivery", "Where is my parcel"),
        (1, train_date, "damage", "Gerät kaputt"),
        (2, test_date, "delivery", '"Ger\\u00e4t"'),
        (1, None, "unseen", "Gerät"),
        (1, train_date, None, "PARCEL?"),
        (1, test_date, None, ""),
        (1, test_date, None, None),
    )
    predictions = collect_rows(
        message_tag_model(spark, data(support_messages=messages)), "id predicted_tag"
    )
    assert predictions[:3] == [(3, "damage"), (4, "damage"), (5, "delivery")]
    assert predictions[3:] in ([(6, "damage")], [(6, "delivery")])


def test_tag_model_handles_single_class_training_data(spark, data):
    messages = make_records(
        "date tag_name", (datetime(2026, 5, 1), "only"), (None, None), source=1
    )
    input_dir = data(
        support_messages=[{**row, "message_content": "text"} for row in messages]
    )
    assert collect_rows(
        message_tag_model(spark, input_dir), "predicted_tag confidence"
    ) == [("only", 1.0)]


def test_refund_estimates_outperform_median_baseline(spark, large_sample_dir):
    training_clause = "FROM amazon_returns WHERE request_date < '2026-06-01'"
    _, [(median,)] = run_sql(
        large_sample_dir, f"SELECT median(refunded_amount) {training_clause}"
    )
    predictions = collect_rows(missing_refund_estimate(spark, large_sample_dir))
    held_out = [
        (actual, estimate) for *_, actual, estimate in predictions if actual is not None
    ]
    mae = statistics.mean(abs(actual - estimate) for actual, estimate in held_out)
    assert mae < 0.7 * statistics.mean(abs(actual - median) for actual, _ in held_out)


def test_refund_estimates_follow_fallback_order_without_target_leakage(spark, data):
    returns = make_records(
        "request_date order_id asin qty refunded_amount",
        (MAY, "O1", "B1", 1, 5.0),
        (JULY, "O1", "B1", 2, 999.0),
        (JULY, "unknown", "B2", None, None),
        (None, None, None, -1, None),
        market_place="UK",
    )
    order_line = {"source_name": "AMAZON", "order_id": "O1", "asin": "B1"}
    listing = {"which_channel": 1, "wrong_sku": 0, "ref_id": "B2", "market_place": "UK"}
    input_dir = data(
        amazon_returns=returns,
        order_transaction=[{**order_line, "quantity": 3, "order_total": 30.0}],
        listing_data=[{**listing, "price": 8.0}],
    )
    predictions = collect_rows(
        missing_refund_estimate(spark, input_dir), "id actual_refund estimated_refund"
    )
    assert predictions == [(2, 999.0, 10.0), (3, None, 8.0), (4, None, 5.0)]


def test_refund_estimates_do_not_mix_currencies(spark, data):
    returns = make_records(
        "request_date market_place asin refunded_amount",
        (MAY, "UK", None, 7.0),
        (MAY, "US", None, 900.0),
        (MAY, "US", None, 900.0),
        (JULY, "UK", "B1", None),
        (JULY, "France", "B1", None),
        (JULY, "Canada", "B2", None),
    )
    sales = [("Canada", 180.0), ("US", 130.0), ("Germany", 120.0)]
    order_lines = make_records(
        "market_place order_total", *sales, source_name="AMAZON", asin="B1", quantity=1
    )
    predictions_df = missing_refund_estimate(
        spark, data(amazon_returns=returns, order_transaction=order_lines)
    )
    assert collect_rows(predictions_df, "id estimated_refund") == [
        (4, 7.0),
        (5, 120.0),
        (6, 0.0),
    ]


@pytest.mark.parametrize("model", [message_tag_model, missing_refund_estimate])
def test_models_handle_edge_case_rows_and_empty_input(
    big_spark, awkward_dir, empty_dir, model
):
    estimates = [row[-1] for row in model(big_spark, awkward_dir).collect()]
    assert estimates and all(math.isfinite(value) and value >= 0 for value in estimates)
    assert model(big_spark, empty_dir).isEmpty()
