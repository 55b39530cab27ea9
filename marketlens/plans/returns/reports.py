"""Build the six daily reports by name, and filter, union and summarize them."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, try_divide

from marketlens.functions.money import cents, rounded_total
from marketlens.operators.filters import filter_by_conditions
from marketlens.operators.joins import union_with_label
from marketlens.plans.returns import hotspots, mismatch
from marketlens.plans.returns.bridge import get_returned_lines
from marketlens.plans.returns.normalize import recent_amazon, recent_ebay
from marketlens.sources.tables import Tables

AMAZON_REASONS = "amazon_return_reasons"
AMAZON_SKUS = "amazon_return_skus"
EBAY_REASONS = "ebay_return_reasons"
EBAY_SKUS = "ebay_return_skus"
AMAZON_MISMATCHES = "amazon_mismatch_candidates"
EBAY_MISMATCHES = "ebay_mismatch_candidates"

REASON_REPORTS = (AMAZON_REASONS, EBAY_REASONS)
SKU_REPORTS = (AMAZON_SKUS, EBAY_SKUS)
MAIN_REPORTS = (AMAZON_REASONS, AMAZON_SKUS, EBAY_REASONS, EBAY_SKUS)
MISMATCH_REPORTS = (AMAZON_MISMATCHES, EBAY_MISMATCHES)
ALL_REPORTS = MAIN_REPORTS + MISMATCH_REPORTS

# Key columns that identify a report row across runs.
REPORT_KEYS = {
    AMAZON_REASONS: ("ccy", "reason"),
    AMAZON_SKUS: ("ccy", "sku", "asin"),
    EBAY_REASONS: ("ccy", "reason"),
    EBAY_SKUS: ("ccy", "sku"),
    AMAZON_MISMATCHES: ("sku", "asin", "market_place"),
    EBAY_MISMATCHES: ("sku", "item_id", "ccy"),
}


def get_report_channel(name: str) -> str:
    """Return the channel of the named report: ``amazon`` or ``ebay``."""
    if name not in ALL_REPORTS:
        raise ValueError(f"there is no report called {name!r}")
    return name.partition("_")[0]


def load_report_source(name: str, tables: Tables, run_date: date) -> DataFrame:
    """Load the normalized returns that a report is built from."""
    return (recent_amazon if get_report_channel(name) == "amazon" else recent_ebay)(
        tables, run_date
    )


def build_report(
    name: str, tables: Tables, run_date: date, rank_skus: bool = True
) -> DataFrame:
    """Build the named report. Pass ``rank_skus=False`` if a SKU report will only be aggregated."""
    returns = load_report_source(name, tables, run_date)
    if name in REASON_REPORTS:
        return hotspots.rank_return_reasons(returns)
    if name == AMAZON_MISMATCHES:
        return mismatch.find_amazon_candidates(returns, tables.listing_data)
    if name == EBAY_MISMATCHES:
        return mismatch.find_ebay_candidates(
            returns, tables.order_transaction, tables.listing_data
        )
    if name == AMAZON_SKUS:
        totals = hotspots.aggregate_amazon_skus(returns)
    else:
        totals = hotspots.aggregate_ebay_skus(returns, tables.order_transaction)
    return hotspots.rank_skus(totals) if rank_skus else totals


def with_shared_lines(tables: Tables, names: Collection[str], run_date: date) -> Tables:
    """Share one scan of the order lines, by far the largest source, between two eBay reports."""
    if EBAY_SKUS not in names or EBAY_MISMATCHES not in names:
        return tables
    returns = recent_ebay(tables, run_date)
    return tables.replacing(
        order_transaction=get_returned_lines(tables.order_transaction, returns)
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports, adding ``report`` (the report name) and ``subject`` (the reason or SKU)."""
    with_subjects = {
        name: df.withColumn(
            "subject", col("reason" if name in REASON_REPORTS else "sku")
        )
        for name, df in reports.items()
    }
    return union_with_label(with_subjects, "report")


def build_main_report_totals(tables: Tables, run_date: date) -> DataFrame:
    """Build and union the four main reports for aggregation, skipping SKU ranking."""
    return union_reports(
        {
            name: build_report(name, tables, run_date, rank_skus=False)
            for name in MAIN_REPORTS
        }
    )


def filter_report(
    report: DataFrame,
    ccy: str,
    reason: str | None = None,
    min_refund: Decimal | None = None,
    max_refund: Decimal | None = None,
    min_returns: int = 1,
) -> DataFrame:
    """Filter a main report, preserving its original ranks.

    Exactly one currency is required, since amounts in different currencies aren't comparable.
    """
    if not isinstance(ccy, str) or not ccy.isalnum():
        raise ValueError(f"choose exactly one currency, not {ccy!r}")
    reason_column = "top_reason" if "top_reason" in report.columns else "reason"
    filtered = filter_by_conditions(report, equal={"ccy": ccy, reason_column: reason})
    if min_refund is not None:
        filtered = filtered.where(col("total_refunded") >= min_refund)
    if max_refund is not None:
        filtered = filtered.where(col("total_refunded") <= max_refund)
    return filtered.where(col("return_count") >= min_returns)


def compute_report_kpis(combined_reports: DataFrame) -> DataFrame:
    """Compute totals, average refund per return and largest row total, per report and currency."""
    total_returns = F.sum("return_count")
    total_refund = rounded_total("total_refunded")
    return combined_reports.groupBy("report", "ccy").agg(
        total_returns.alias("total_returns"),
        total_refund.alias("total_refund"),
        cents(try_divide(total_refund, total_returns)).alias("average_refund"),
        count_distinct("subject").alias("unique_subjects"),
        F.max("total_refunded").alias("largest_refund"),
    )
