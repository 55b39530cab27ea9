"""Named queries on traffic, segments and gates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, trunc

from marketlens.functions.channels import AMAZON, LISTING_KEY
from marketlens.functions.periods import Period
from marketlens.operators.filters import (
    filter_by_period,
    filter_latest_period,
    filter_by_conditions,
)
from marketlens.operators.joins import drop_null_keys
from marketlens.operators.ranking import with_rank
from marketlens.plans.ads.performance import aggregate_by_product
from marketlens.plans.sales.lines import filter_completed
from marketlens.plans.traffic import funnel, gates, segments
from marketlens.plans.traffic.gates import DEFAULT_THRESHOLDS, GateThresholds
from marketlens.session import new_scratch_path
from marketlens.settings import DEFAULT_RUN_DATE
from marketlens.sources.stored_table import StoredTable
from marketlens.sources.tables import Tables


def traffic_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly organic impressions, clicks, conversions and rates per listing."""
    traffic = drop_null_keys(Tables(spark, data_dir).traffic_data, ["date"])
    return funnel.compute_organic_funnel(
        traffic, [trunc("date", "month").alias("month"), *LISTING_KEY]
    )


def sales_vs_traffic(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return revenue and organic funnel metrics for each listing with sales last month."""
    tables = Tables(spark, data_dir)
    month = Period.last_completed("month", run_date)
    return funnel.combine_sales_and_traffic(
        _get_completed_sales(tables, month), _get_period_traffic(tables, month)
    )


def paid_vs_organic_traffic(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare last month's paid and organic impressions and rates for each Amazon listing."""
    tables = Tables(spark, data_dir)
    month = Period.last_completed("month", run_date)
    organic = _get_period_traffic(tables, month).where(col("which_channel") == AMAZON)
    paid = _get_product_ad_performance(tables, month).where(col("source") == AMAZON)
    return funnel.compare_paid_and_organic_traffic(organic, paid).drop("which_channel")


def paid_vs_organic_revenue(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return last month's paid revenue, organic revenue and ad spend per listing."""
    tables = Tables(spark, data_dir)
    month = Period.last_completed("month", run_date)
    return funnel.split_paid_and_organic_revenue(
        _get_completed_sales(tables, month), _get_product_ad_performance(tables, month)
    )


def full_funnel(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return last month's paid and organic impressions, clicks and revenue per listing."""
    tables = Tables(spark, data_dir)
    month = Period.last_completed("month", run_date)
    return funnel.split_paid_and_organic_revenue(
        _get_completed_sales(tables, month),
        _get_product_ad_performance(tables, month),
        _get_period_traffic(tables, month),
    )


def listing_segments(
    spark: SparkSession,
    data_dir: str,
    ref_id: str | None = None,
    output_dir: str | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Segment Amazon and eBay listings by traffic and write one partition per semi-monthly period.

    Returns the stored table, optionally filtered to the latest period or a single listing.
    Partitions for periods that are no longer in the traffic data are retained.
    """
    table = _get_period_partitioned_table(
        spark, output_dir or new_scratch_path(spark, "segments")
    )
    table.replace_partitions(
        segments.segment_listings(Tables(spark, data_dir).traffic_data)
    )
    stored_segments = (
        filter_latest_period(table.read(), "period_start")
        if latest_only
        else table.read()
    )
    return filter_by_conditions(stored_segments, equal={"ref_id": ref_id}).drop("owner")


def latest_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count, moves from other segments and sales per latest-period segment."""
    tables = Tables(spark, data_dir)
    latest_segments = segments.get_latest_segments(
        tables.traffic_data, tables.order_transaction
    )
    return segments.summarize_segments(
        latest_segments, ["which_channel", "market_place", "category_name"]
    )


def segment_members(
    spark: SparkSession, data_dir: str, segment_name: str = "Champions"
) -> DataFrame:
    """Return the listings currently in a segment, ranked by revenue within each marketplace."""
    tables = Tables(spark, data_dir)
    members = (
        segments.get_latest_segments(tables.traffic_data, tables.order_transaction)
        .where(col("segment_name") == segment_name)
        .select(
            *LISTING_KEY, "category_name", "owner", "previous_segment_name", "revenue"
        )
    )
    return with_rank(members, ["market_place"], [desc("revenue"), *LISTING_KEY])


def owner_segment_history(
    spark: SparkSession, data_dir: str, owner: str | None = None
) -> DataFrame:
    """Count listings by period, owner and segment."""
    all_segments = segments.segment_listings(Tables(spark, data_dir).traffic_data)
    owner_segments = filter_by_conditions(all_segments, equal_any_case={"owner": owner})
    return segments.count_listings_by_segment(owner_segments, ["owner"])


def listing_gates(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limits: GateThresholds = DEFAULT_THRESHOLDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the first health gate that each Amazon listing failed in the last complete period.

    Also overwrites the period's partition with the full results, including all metrics and the
    gates passed.
    """
    partitions = [segments.get_last_complete_period(run_date).start.isoformat()]
    table = _get_period_partitioned_table(
        spark, output_dir or new_scratch_path(spark, "gates")
    )
    table.replace_partitions(
        _evaluate_listing_gates(Tables(spark, data_dir), run_date, limits), partitions
    )
    return table.read(partitions).select(*gates.AMAZON_LISTING_KEY, "gate", "label")


def gate_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limits: GateThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarize Amazon listing counts and revenue by marketplace, owner and first failed gate."""
    return gates.summarize_gate_failures(
        _evaluate_listing_gates(Tables(spark, data_dir), run_date, limits), limits
    )


def gate_watchlists(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limits: GateThresholds = DEFAULT_THRESHOLDS,
    owner: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return Amazon listings to scale up, or to review for sessions, CTR, sales rank or returns."""
    watchlists = gates.build_watchlists(
        _evaluate_listing_gates(Tables(spark, data_dir), run_date, limits), limits
    )
    return filter_by_conditions(
        watchlists, equal={"category_name": category}, equal_any_case={"owner": owner}
    )


def _get_completed_sales(tables: Tables, period: Period) -> DataFrame:
    return filter_completed(tables.order_transaction, period=period)


def _get_period_traffic(tables: Tables, period: Period) -> DataFrame:
    return filter_by_period(tables.traffic_data, "date", period)


def _get_product_ad_performance(tables: Tables, period: Period) -> DataFrame:
    return aggregate_by_product(
        filter_by_period(tables.ppc_performance, "date", period), tables.ppc
    )


def _evaluate_listing_gates(
    tables: Tables, run_date: date, limits: GateThresholds
) -> DataFrame:
    metrics = gates.compute_listing_metrics(
        tables.traffic_data,
        tables.listing_data,
        tables.order_transaction,
        tables.amazon_returns,
        segments.get_last_complete_period(run_date),
    )
    return gates.evaluate_gates(metrics, limits)


def _get_period_partitioned_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, "period", "period_start")
