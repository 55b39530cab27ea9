"""Tests for source mixing, checked against a full sort by the sampling key (``draw``)."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm import mixing
from marketlens.llm.queries import source_mix
from tests.helpers import get_executed_plan, collect_rows


def apply_mixture(df, weights, budget, max_epochs=3):
    sizes = mixing.collect_source_sizes(df)
    targets = mixing.allocate_budget(sizes, weights, budget, max_epochs)
    return mixing.with_copy_counts(df, mixing.compute_quotas(df, sizes, targets))


@pytest.fixture(scope="module")
def drawn(table):
    """Documents with half their sampling keys so close that only the finest level separates them."""
    rng = random.Random(3)
    sampling_keys = rng.sample(range(3000), 1000) + rng.sample(range(2**60), 1000)
    records = [
        (rng.choice(["hot", "hot", "b", None]), rng.randint(1, 99), key)
        for key in sampling_keys
    ]
    return table("source string, size long, draw long", records)


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 0, None: 5}
    weights = dict(a=3, b=2, c=1, d=9)
    targets = mixing.allocate_budget(sizes, weights, 400, 2)
    assert targets == {"a": 20, "b": 200, "c": 180, "d": 0, None: 0}
    assert sum(mixing.allocate_budget(sizes, weights, 10**6, 2).values()) == 2220
    with pytest.raises(ValueError, match="negative"):
        mixing.allocate_budget(sizes, {"a": -1}, 1, 1)


def test_thresholds_match_full_sort_and_larger_budgets_yield_supersets(drawn):
    previous_copies = Counter()
    for budget in (20_000, 95_000, 170_001):
        rows = sorted(
            apply_mixture(drawn, {"hot": 1, "b": 2, None: 4}, budget).collect(),
            key=lambda r: r.draw,
        )
        cumulative_size = Counter()
        for row in rows:
            epochs, remainder = divmod(row.target, row.source_size)
            assert row.copies == epochs + (
                cumulative_size[row.source] + row.size / 2 <= remainder
            )
            cumulative_size[row.source] += row.size
        current_copies = Counter({row.draw: row.copies for row in rows})
        assert previous_copies < current_copies
        previous_copies = current_copies


def test_plan_has_no_sort_or_shuffle(drawn):
    plan = get_executed_plan(
        mixing.repeat_rows(apply_mixture(drawn, {"hot": 1}, 70_000))
    )
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_handles_edge_case_rows_and_column_name_collisions(table):
    schema = (
        "doc_id long, text string, source string, size string, threshold int, epoch int"
    )
    edge_cases = [(None, "a\tb\xa0c", None)] * 2 + [
        (1, None, "void"),
        (2, "w " * 500_000, "long"),
    ]
    docs_df = mixing.with_sampling_columns(
        table(schema, [(*row, "x", 7, 8) for row in edge_cases]), mixing.word_count()
    )
    mixed_df = mixing.repeat_rows(
        apply_mixture(docs_df, {None: 1, "void": 1, "long": 1}, 500_008, max_epochs=2)
    )
    assert collect_rows(mixed_df, "doc_id size threshold epoch") == [
        (2, 500_000, 7, 0),
        *[(None, 2, 7, epoch) for epoch in (0, 0, 1, 1)],
    ]
    assert (
        apply_mixture(
            mixing.with_sampling_columns(table(schema, []), mixing.word_count()), {}, 9
        ).collect()
        == []
    )


def test_default_mix_matches_hand_computed_totals(session, table, tmp_path):
    sizes = {"B": 10, "a": 200, "é": 100, None: 90}
    records = [(n, "w", source) for source, size in sizes.items() for n in range(size)]
    table("doc_id long, text string, source string", records).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mixed_df = source_mix(session, str(tmp_path))
    totals_df = mixed_df.groupBy("source", "source_size", "target").sum("taken")
    expected = [
        ("B", 10, 20, 20),
        ("a", 200, 200, 200),
        ("é", 100, 200, 200),
        (None, 90, 180, 180),
    ]
    assert collect_rows(totals_df) == expected


def test_query_is_deterministic_and_within_half_a_document_of_targets(
    spark, sample_dir
):
    mixed_df = source_mix(spark, sample_dir)
    assert collect_rows(mixed_df) == collect_rows(source_mix(spark, sample_dir))
    source_stats_df = mixed_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.max("copies")
    )
    for _, target, sampled_size, max_doc_size, max_copies in source_stats_df.collect():
        assert abs(sampled_size - target) <= max_doc_size / 2 and max_copies <= 2
