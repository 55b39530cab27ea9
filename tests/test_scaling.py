"""Tests for the query plan properties needed to handle large tables and data skew."""

from __future__ import annotations

import re
import tempfile
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    md5,
    spark_partition_id,
    when,
)

from marketlens.catalog import QUERIES
from marketlens.operators.aggregates import with_group_totals
from marketlens.operators.allocation import allocate_evenly
from marketlens.operators.components import connected_components
from marketlens.operators.joins import many_to_many_join, join_null_safe, lookup
from marketlens.operators.ranking import deduplicate_by_key, top_k, with_rank
from marketlens.plans.returns.reports import EBAY_SKUS, build_report
from marketlens.session import (
    CHECKPOINT_DIR_KEY,
    discarding_intermediates,
    materialize,
    new_scratch_path,
    clone_session,
)
from marketlens.settings import DEFAULT_RUN_DATE
from marketlens.sources.tables import Tables
from tests.helpers import get_executed_plan

ROW_COUNT = 90_000


@pytest.fixture(scope="module")
def skewed(big_spark):
    """Return a DataFrame in which a third of the rows share one key.

    The session's AQE size thresholds are scaled down to match the small dataset.
    """
    conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    df = clone_session(big_spark, conf).range(0, ROW_COUNT, numPartitions=8)
    return df.select(
        "id", key.alias("k"), md5(col("id").cast("string")).alias("payload")
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("join", [lookup, join_null_safe])
def test_joining_hot_key_to_its_totals_uses_skew_join(skewed, join):
    totals_df = skewed.groupBy("k").count()
    aggregated_df = (
        join(skewed, totals_df, ["k"])
        .groupBy("k")
        .agg(F.max("payload"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_rank_and_group_totals_spread_hot_key_across_partitions(skewed):
    assert (
        largest_partition_fraction(with_rank(skewed, ["k"], ["id"]).where("rank > 0"))
        < 0.25
    )
    with_totals_df = with_group_totals(skewed, ["k"], {"n": count("*")})
    assert (
        largest_partition_fraction(with_totals_df.where("n > 0 OR payload = ''")) < 0.25
    )


def test_allocation_on_hot_key_avoids_row_explosion_and_partition_skew(skewed):
    facts_df = skewed.select("k", lit(3.0).alias("amount"))
    allocated_df = allocate_evenly(
        facts_df, skewed, ["k"], "payload", {"amount": "amount"}
    )
    assert allocated_df.agg(count("*"), F.sum("amount")).first() == (
        ROW_COUNT,
        3 * ROW_COUNT,
    )
    assert largest_partition_fraction(allocated_df) < 0.25


def test_many_to_many_join_spreads_hot_key_across_partitions(skewed):
    left = skewed.where("id < 300").select("k", "id")
    joined_df = many_to_many_join(
        left, skewed.where("id >= 150").select("k", "payload"), ["k"], "left"
    )
    assert joined_df.agg(count("*"), count("payload")).first() == (2_995_200, 2_995_100)
    assert largest_partition_fraction(joined_df.where("id >= 0 OR payload = ''")) < 0.25


def test_change_history_pushes_down_date_filter_and_window_limit(spark, sample_dir):
    verbose_spark = clone_session(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(QUERIES["ad_change_history"](verbose_spark, sample_dir))
    assert "LessThan(snapshot_date,2026-07-15)" in plan
    assert re.search(r"WindowGroupLimit .*\[snapshot_date#\d+ DESC.* Partial", plan)


def test_key_coverage_applies_semi_join_before_aggregation(spark, sample_dir):
    df = QUERIES["return_sku_key_coverage"](spark, sample_dir)
    plan_below_join = (
        df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .partition("Join LeftSemi")[2]
    )
    assert (
        plan_below_join and "Aggregate" not in plan_below_join.partition("Relation")[0]
    )


def test_ebay_sku_report_scans_order_lines_once(spark, sample_dir):
    # Disable AQE so that empty branches are not pruned from the plan.
    no_aqe_spark = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    report_df = build_report(
        EBAY_SKUS, Tables(no_aqe_spark, sample_dir), DEFAULT_RUN_DATE, rank_skus=False
    )
    assert (
        len(
            re.findall(
                r"FileScan parquet \[order_id#\d+,item_id", get_executed_plan(report_df)
            )
        )
        == 1
    )


def test_deduplicate_and_top_k_limit_rows_before_shuffle(skewed):
    for limited_df in (
        deduplicate_by_key(skewed, ["k"], ["id"]),
        top_k(skewed, ["k"], ["id"], 10),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(limited_df))
    assert "TakeOrderedAndProject" in get_executed_plan(
        top_k(skewed, [], ["payload"], 10)
    )


def test_connected_components_size_estimate_stays_bounded_across_iterations(spark):
    edges_df = spark.range(20_000).select("id", col("id") + 1)
    components_df = connected_components(edges_df)
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**7
    )
    assert components_df.agg(count("*"), count_distinct("component")).first() == (
        20_001,
        1,
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    verbose_spark = clone_session(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(QUERIES["ebay_return_reasons"](verbose_spark, sample_dir))
    assert "EqualTo(res_his_order,0.0)" in plan
    assert "GreaterThanOrEqual(request_date,2026-04-14" in plan
    assert "comments" not in plan


def test_intermediates_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with discarding_intermediates():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert (
            scoped_file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY, "/"))
            and scoped_file.exists()
        )
    assert outer_file.exists() and not scoped_file.exists()


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode():
    spark = mock.Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        spark.sparkContext.master = master
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
            new_scratch_path(spark, "test")
    spark.sparkContext.master = "local[2]"
    assert new_scratch_path(spark, "test").startswith(tempfile.gettempdir())


def test_fingerprint_comparison_plan_does_not_recompute_reports(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["report_fingerprint"](spark, awkward_dir))
    assert "Aggregate" not in plan
    assert plan.count("Sort [") == 1
