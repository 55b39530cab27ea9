"""Test the generic operators against brute-force results, under small- and large-input plans."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import count, desc, desc_nulls_last

from marketlens.functions.periods import Period
from marketlens.operators import (
    aggregates,
    comparison,
    filters,
    joins,
    quality,
    ranking,
)
from marketlens.operators.allocation import allocate_evenly, attribute_to_first_target
from marketlens.operators.components import connected_components
from marketlens.operators.upsert import with_audit_dates, upsert
from tests.helpers import sort_rows, collect_rows


def generate_skewed_rows(num_rows):
    """Return ``(id, group, value)`` rows with a hot key, a null key, ties and null values."""
    rng = random.Random(num_rows)
    groups = ["hot"] * 10 + [None, None] + [f"g{n}" for n in range(12)]
    return [
        (n, rng.choice(groups), rng.choice([None, *range(20)])) for n in range(num_rows)
    ]


@pytest.mark.parametrize("within", [["grp"], []])
def test_ranks_match_sorted_positions(frame, within):
    records = generate_skewed_rows(2000)
    rank_by_group, expected = defaultdict(int), []
    for row_id, group, _ in sorted(
        records, key=lambda r: (r[2] is None, -(r[2] or 0), r[0])
    ):
        rank_by_group[group if within else None] += 1
        expected.append((row_id, rank_by_group[group if within else None]))

    df = frame("id int, grp string, v int", records)
    order_by = [desc_nulls_last("v"), "id"]
    assert collect_rows(ranking.with_rank(df, within, order_by), "id rank") == sorted(
        expected
    )
    for k in (3, 1500):
        expected_top_k = sorted(pair for pair in expected if pair[1] <= k)
        assert (
            collect_rows(ranking.top_k(df, within, order_by, k), "id rank")
            == expected_top_k
        )


def test_pagination_has_no_overlaps_or_gaps(frame):
    df = frame("id int", [(n,) for n in range(7)])
    paginated_df = ranking.with_pagination(df, [desc("id")], page_size=3)
    assert collect_rows(paginated_df, "id page") == [
        (0, 3),
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 1),
        (5, 1),
        (6, 1),
    ]
    assert collect_rows(ranking.get_sorted_page(df, [desc("id")], 2, 3)) == [
        (1, 6),
        (2, 5),
        (3, 4),
    ]
    with pytest.raises(ValueError, match="page_size"):
        ranking.with_pagination(df, ["id"], page_size=0)


def test_medians_are_exact(frame):
    records = generate_skewed_rows(300) + [
        (-1, "pair", 1),
        (-2, "pair", 4),
        (-3, "single", 9),
    ]
    values_by_group = defaultdict(list)
    for _, group, value in records:
        if value is not None:
            values_by_group[group].append(value)
    medians_df = aggregates.compute_exact_medians(
        frame("id int, grp string, v int", records), ["grp"], ["v"]
    )
    assert dict(medians_df.collect()) == {
        g: statistics.median(v) for g, v in values_by_group.items()
    }


def test_share_of_group_total_and_grand_total(frame):
    df = frame("g string, n long", [("a", 1), ("a", 2), (None, 5)])
    assert collect_rows(
        aggregates.with_share_of_total(df, "n", ["g"], "pct"), "n pct"
    ) == [
        (1, 33.3),
        (2, 66.7),
        (5, 100.0),
    ]
    overall_df = aggregates.with_share_of_total(df, "n", [], "pct")
    assert collect_rows(overall_df, "n pct") == [(1, 12.5), (2, 25.0), (5, 62.5)]


def test_grouping_sets_distinguish_null_values_from_subtotals(frame):
    df = frame("a string, b string", [("x", None), ("x", "y")])
    totals_df = aggregates.aggregate_grouping_sets(
        df, {"top": ["a"], "fine": ["a", "b"]}, {"n": count("*")}
    )
    assert collect_rows(totals_df) == [
        ("fine", "x", "y", 1),
        ("fine", "x", None, 1),
        ("top", "x", None, 2),
    ]


def test_compare_periods_keeps_keys_present_in_only_one_period(frame):
    may, june = date(2026, 5, 9), date(2026, 6, 9)
    df = frame("k string, d date, x double", [("gone", may, 4.0), ("new", june, 2.0)])
    periods = {"month": (Period.month_of(june), Period.month_of(may))}
    assert collect_rows(aggregates.compare_periods(df, ["k"], "d", "x", periods)) == [
        ("month", "gone", 0.0, 4.0, -4.0, -100.0),
        ("month", "new", 2.0, 0.0, 2.0, None),
    ]


def test_null_keys_match_only_in_null_safe_operators(frame):
    left = frame("k string, x int", [("a", 1), ("b", 2), (None, 3)])
    right = frame("k string, y int", [("a", 10), (None, 30), ("c", 40)])
    assert collect_rows(joins.lookup(left, right, ["k"]), "x y") == [
        (1, 10),
        (2, None),
        (3, None),
    ]
    assert collect_rows(joins.semi_join(left, right.union(right), ["k"]), "x") == [(1,)]
    assert collect_rows(joins.anti_join(left, right, ["k"]), "x") == [(2,), (3,)]
    expected_joined = [("a", 1, 10), ("b", 2, None), ("c", None, 40), (None, 3, 30)]
    assert (
        collect_rows(joins.join_null_safe(left, right, ["k"], "full"))
        == expected_joined
    )
    expected_totals = [("a", 1, 20), ("b", 2, 0), ("c", 0, 80), (None, 3, 60)]
    assert (
        collect_rows(joins.merge_totals([left, right, right], ["k"])) == expected_totals
    )


def test_allocation_preserves_total_and_ignores_duplicate_lines(frame):
    facts_df = frame(
        "o string, x double", [("1", 9.0), ("1", 3.0), ("2", 5.0), (None, 1.0)]
    )
    lines_df = frame(
        "o string, sku string", [("1", "A"), ("1", "A"), ("1", None), (None, "Z")]
    )
    allocated_df = allocate_evenly(
        facts_df, lines_df, ["o"], "sku", {"x": "x"}, keep_unmatched=True
    )
    expected = [("1", "A", 6.0), ("1", None, 6.0), ("2", None, 5.0), (None, None, 1.0)]
    assert collect_rows(allocated_df, "o sku x") == expected
    assert (
        collect_rows(
            allocate_evenly(facts_df, lines_df, ["o"], "sku", {"x": "x"}), "o sku x"
        )
        == expected[:2]
    )
    attributed_df = attribute_to_first_target(facts_df, lines_df, ["o"], "sku")
    assert collect_rows(attributed_df, "o sku") == [
        ("1", "A"),
        ("1", "A"),
        ("2", None),
        (None, None),
    ]


def test_connected_components_match_brute_force(frame):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(300)]
    edges += [(1000, 1000 + n) for n in range(300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    edges += [(5000, 5001), (5001, 5002), (5002, 5000), (6000, 6000), (6001, None)]

    expected_by_node = {}
    for src, dst in edges:
        if dst is not None and src != dst:
            merged = expected_by_node.get(src, {src}) | expected_by_node.get(dst, {dst})
            expected_by_node.update(dict.fromkeys(merged, merged))
    actual_by_label = defaultdict(set)
    for node, label in connected_components(frame("a int, b int", edges)).collect():
        actual_by_label[label].add(node)
    assert set(map(frozenset, actual_by_label.values())) == set(
        map(frozenset, expected_by_node.values())
    )
    assert all(label in nodes for label, nodes in actual_by_label.items())


def test_upsert_replaces_entire_rows_and_is_idempotent(frame):
    monday = date(2026, 7, 6)
    friday = date(2026, 7, 10)
    target_df = with_audit_dates(
        frame("k string, v int", [("a", 1), ("b", 2), (None, 3)]), monday
    )
    updates_df = with_audit_dates(
        frame("k string, v int", [("b", None), (None, 4), ("c", 5)]), friday
    )
    merged_df = upsert(target_df, updates_df, ["k"])
    assert collect_rows(merged_df) == [
        ("a", 1, monday, monday, "kept"),
        ("b", None, monday, friday, "updated"),
        ("c", 5, friday, friday, "inserted"),
        (None, 4, monday, friday, "updated"),
    ]
    rerun_df = upsert(merged_df.drop("action"), updates_df, ["k"])
    assert collect_rows(rerun_df.drop("action")) == collect_rows(
        merged_df.drop("action")
    )


def test_filters(frame):
    df = frame("p int, name string", [(1, "Ann"), (2, "ANN"), (2, "Annie"), (2, None)])
    assert collect_rows(
        filters.filter_by_conditions(df, equal={"name": ["Ann", "Bo"], "p": None})
    ) == [(1, "Ann")]
    assert collect_rows(
        filters.filter_by_conditions(df, equal_any_case={"name": "ann"}), "p"
    ) == [(1,), (2,)]
    assert collect_rows(
        filters.filter_by_conditions(df, equal={"p": 2}, containing={"name": "nn"})
    ) == [(2, "Annie")]
    assert collect_rows(filters.search_text(df, ["name"], "NIE")) == [(2, "Annie")]
    assert collect_rows(filters.filter_latest_period(df, "p"), "p") == [(2,)] * 3
    assert (
        collect_rows(filters.filter_latest_period(df, "p").where("name = 'Ann'")) == []
    )


def test_fingerprint_depends_on_content_but_not_row_order(frame):
    variants = {
        "base": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "empty for null": [("a", ""), ("b", "c")],
        "moved value": [(None, "a"), ("b", "c")],
        "swapped cells": [("a", "c"), ("b", None)],
        "repeated row": [("a", None), ("b", "c"), ("b", "c"), ("b", "c")],
    }
    digests = {
        name: comparison.compute_fingerprint(frame("x string, y string", records))
        .first()
        .digest
        for name, records in variants.items()
    }
    assert digests.pop("reordered") == digests["base"]
    assert len(set(digests.values())) == len(digests)


def test_diff_snapshots_reports_added_removed_and_changed_rows(frame):
    old_df = frame(
        "k string, a int, b int", [("same", 1, None), ("gone", 1, 1), (None, 1, None)]
    )
    new_df = frame(
        "k string, a int, b int", [("same", 1, None), ("new", None, None), (None, 2, 5)]
    )
    assert collect_rows(
        comparison.diff_snapshots(old_df, new_df, ["k"], may_change=["a"])
    ) == [
        ("gone", "removed", None, None, None, False),
        ("new", "added", None, None, None, False),
        (None, "changed", "a", "1", "2", True),
        (None, "changed", "b", None, "5", False),
    ]
    assert collect_rows(comparison.diff_snapshots(new_df, new_df, ["k"])) == []


def test_reconciliation_fails_outside_tolerance_or_on_missing_key(frame):
    schema = "k string, x decimal(18,2)"
    third_of_total = Decimal("3.33")
    report_df = frame(
        schema, [("rounded", third_of_total)] * 3 + [("short", Decimal("9.99"))]
    )
    source_df = frame(
        schema, [(key, Decimal(10)) for key in ("rounded", "short", "lost")]
    )
    result_df = comparison.reconcile(report_df, source_df, ["k"], "x", Decimal("0.005"))
    assert collect_rows(result_df, "k difference passed") == [
        ("lost", -10.0, False),
        ("rounded", -0.01, True),
        ("short", -0.01, False),
    ]


def test_date_order_is_checked_across_id_buckets(frame):
    rng = random.Random(3)
    ids = sorted(
        {rng.randrange(-(2**bits), 2**bits) for bits in range(1, 64) for _ in range(8)}
    )
    dates = [
        rng.choice([None, date(2026, 1, 1) + timedelta(rng.randrange(9))]) for _ in ids
    ]
    non_null_dates = [day for day in dates if day]
    df = frame("id long, d date", rng.sample(list(zip(ids, dates)), len(ids)))
    checks_df = quality.check_table(df, ["id"], "d", "id", min_rows=len(ids) + 2)
    assert collect_rows(checks_df, "check_name violations") == sort_rows(
        [
            (
                "date_order",
                sum(
                    curr < prev
                    for prev, curr in zip(non_null_dates, non_null_dates[1:])
                ),
            ),
            ("required", len(dates) - len(non_null_dates)),
            ("row_floor", 2),
            ("unique_key", 0),
        ]
    )
