"""Reconciliation and reproducibility checks for the four main reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from marketlens.functions.columns import is_true
from marketlens.operators.comparison import compute_fingerprint, reconcile
from marketlens.operators.joins import union_with_label, drop_null_keys
from marketlens.plans.returns import reports
from marketlens.session import materialize, run_concurrently
from marketlens.sources.tables import Tables

# Split refunds are rounded per report row, so each row can be off by up to half a cent.
SPLIT_TOLERANCE = Decimal("0.005")


def reconcile_reports(
    report_totals: DataFrame, tables: Tables, run_date: date
) -> DataFrame:
    """Compare each main report's refund total, per currency, with a direct sum of its source."""
    sources = {
        name: reports.load_report_source(name, tables, run_date)
        for name in reports.MAIN_REPORTS
    }
    sources[reports.AMAZON_SKUS] = drop_null_keys(sources[reports.AMAZON_SKUS], ["sku"])
    refunds = {
        name: returns.select("ccy", col("refund").alias("total_refunded"))
        for name, returns in sources.items()
    }
    tolerance = when(col("report") == reports.EBAY_SKUS, SPLIT_TOLERANCE).otherwise(0)
    return reconcile(
        report_totals,
        union_with_label(refunds, "report"),
        ["report", "ccy"],
        "total_refunded",
        tolerance,
    )


def fingerprint_reports(tables: Tables, run_date: date) -> DataFrame:
    """Compute the row count and digest of each main report, per currency.

    Each report's small set of digests is materialised before the union. They are all partitioned
    by currency, so Spark would otherwise fuse the final stages of every report and run into the
    same tasks, and each task would need the sort and aggregation buffers for all of them.
    """

    def fingerprint_report(name: str) -> DataFrame:
        return materialize(
            compute_fingerprint(reports.build_report(name, tables, run_date), ["ccy"])
        )

    builders = {
        name: partial(fingerprint_report, name) for name in reports.MAIN_REPORTS
    }
    return union_with_label(run_concurrently(tables.spark, builders), "report")


def compare_runs(fingerprints: Mapping[str, DataFrame]) -> DataFrame:
    """Union the fingerprints of the named runs and flag those that match the first run."""
    digest_if_first = when(col("run_name") == next(iter(fingerprints)), col("digest"))
    first_digest = F.max(digest_if_first).over(Window.partitionBy("report", "ccy"))
    return union_with_label(fingerprints, "run_name").withColumn(
        "same_as_first", is_true(col("digest") == first_digest)
    )


def shuffle_source_rows(tables: Tables) -> Tables:
    """Repartition the source tables to change their row order and expose missing tie-breakers."""
    names = ("amazon_returns", "ebay_returns", "order_transaction")
    return tables.replacing(
        **{
            name: tables[name].repartition(xxhash64(tables[name].columns[0]))
            for name in names
        }
    )
