"""Named data quality queries. "Recent" means the three months before the run date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from marketlens.functions.periods import ONE_DAY
from marketlens.operators import quality
from marketlens.operators.comparison import diff_snapshots
from marketlens.operators.joins import union_with_label, drop_null_keys
from marketlens.plans.quality import reports as report_checks
from marketlens.plans.returns import normalize, reports
from marketlens.plans.returns.bridge import ORDER_ITEM_KEY, select_sold_skus
from marketlens.plans.returns.normalize import recent_amazon, recent_ebay
from marketlens.settings import DEFAULT_RUN_DATE
from marketlens.sources.tables import Tables

# Amazon reason codes listed in the source table's documentation.
DOCUMENTED_REASONS = (
    "NO_REASON_GIVEN",
    "NOT_AS_DESCRIBED",
    "UNWANTED_ITEM",
    "NOT_COMPATIBLE",
    "QUALITY_UNACCEPTABLE",
    "UNDELIVERABLE_UNKNOWN",
    "DEFECTIVE",
)

# Additional columns that users have requested for the Amazon SKU report.
REQUESTED_COLUMNS = (
    "fulfilment",
    "sub_source_name",
    "market_place",
    "status",
    "category",
)


def report_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reconcile each main report's refund total against its source, per currency."""
    tables = Tables(spark, data_dir)
    report_totals = reports.build_main_report_totals(tables, run_date)
    return report_checks.reconcile_reports(report_totals, tables, run_date)


def report_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days_earlier: int = 7,
    may_change: Sequence[str] = ("rank",),
) -> DataFrame:
    """Diff the Amazon SKU report by row and cell against its snapshot ``days_earlier`` days ago."""
    tables = Tables(spark, data_dir)
    as_of = run_date - timedelta(days=days_earlier)
    old = reports.build_report(
        reports.AMAZON_SKUS, normalize.get_tables_as_of(tables, as_of), as_of
    )
    new = reports.build_report(reports.AMAZON_SKUS, tables, run_date)
    keys = reports.REPORT_KEYS[reports.AMAZON_SKUS]
    return diff_snapshots(old, new.drop("is_top3"), keys, may_change)


def report_fingerprint(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare main report digests to verify row-order independence and find day-over-day changes."""
    tables = Tables(spark, data_dir)
    fingerprint = report_checks.fingerprint_reports
    return report_checks.compare_runs(
        {
            "first": fingerprint(tables, run_date),
            "reordered": fingerprint(
                report_checks.shuffle_source_rows(tables), run_date
            ),
            "day_before": fingerprint(tables, run_date - ONE_DAY),
        }
    )


def refund_value_coverage(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count recent Amazon returns with a missing refund amount, which the reports treat as zero."""
    returns = recent_amazon(Tables(spark, data_dir), run_date)
    return quality.compute_value_coverage(
        returns, "amount", ["ccy"]
    ).withColumnsRenamed(
        {
            "row_count": "return_count",
            "missing": "no_refund_value",
            "pct_missing": "pct_uncosted",
            "known_total": "refund_reported",
        }
    )


def sku_grain_check(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    columns: Sequence[str] = REQUESTED_COLUMNS,
) -> DataFrame:
    """Check which columns can be added to the Amazon SKU report without changing its grain."""
    returns = drop_null_keys(recent_amazon(Tables(spark, data_dir), run_date), ["sku"])
    results = quality.check_grain(returns, ["ccy", "sku", "asin"], columns)
    return results.withColumnRenamed("group_count", "sku_rows")


def join_inflation_guard(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure how much fan-out from joining on ``order_id`` alone inflates recent eBay refunds."""
    tables = Tables(spark, data_dir)
    returns = recent_ebay(tables, run_date)
    lines = tables.order_transaction
    results = quality.measure_join_inflation(
        returns, lines, "order_id", "sku", "amount", ["ccy"]
    )
    return results.withColumnRenamed("keys_that_fan_out", "orders_that_fan_out")


def attribution_coverage(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the recent eBay returns that match one SKU, multiple SKUs or no SKU."""
    tables = Tables(spark, data_dir)
    returns = recent_ebay(tables, run_date)
    lines = select_sold_skus(tables.order_transaction)
    outcomes = quality.summarize_match_outcomes(
        returns, lines, ORDER_ITEM_KEY, "sku", "refund", ["ccy"]
    )
    return outcomes.select(
        "ccy",
        "outcome",
        col("row_count").alias("return_count"),
        "pct_of_count",
        "refund",
    )


def return_sku_key_coverage(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    min_pct: float = 90,
) -> DataFrame:
    """Check which join keys match enough recent Amazon returns to order lines for a return rate."""
    tables = Tables(spark, data_dir)
    returns = recent_amazon(tables, run_date)
    keys = ["sku", "asin", "order_id"]
    return quality.compute_key_coverage(
        returns, tables.order_transaction, keys, min_pct
    )


def source_table_checks(
    spark: SparkSession, data_dir: str, min_rows: int = 100
) -> DataFrame:
    """Check the source tables' row counts, duplicate keys, missing values and late-arriving rows."""
    tables = Tables(spark, data_dir)
    item_key = ["order_id", "item_id"]
    table_specs = {
        "amazon_returns": (tables.amazon_returns, item_key, "request_date"),
        "ebay_returns": (
            normalize.filter_current_ebay_rows(tables.ebay_returns),
            item_key,
            "request_date",
        ),
        "order_transaction": (
            tables.order_transaction,
            ["order_id", "sku"],
            "order_date",
        ),
    }
    results = {
        name: quality.check_table(
            df, key, date_column, sequence=df.columns[0], min_rows=min_rows
        )
        for name, (df, key, date_column) in table_specs.items()
    }
    return union_with_label(results, "table_name")


def reason_code_profile(
    spark: SparkSession, data_dir: str, documented: Sequence[str] = DOCUMENTED_REASONS
) -> DataFrame:
    """Profile Amazon's raw reason codes against the documented list and flag spelling variants."""
    returns = Tables(spark, data_dir).amazon_returns
    gbp_refund = when(col("currency") == "GBP", col("refunded_amount"))
    profile = quality.profile_codes(
        returns, "reason", documented, normalize.base_reason, gbp_refund
    )
    return profile.withColumnsRenamed(
        {"row_count": "return_count", "amount": "gbp_refund"}
    )
