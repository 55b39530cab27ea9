"""Read published reports as a single table, or diff a report against its previous version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.operators.comparison import diff_snapshots
from marketlens.plans.returns.reports import REPORT_KEYS, union_reports
from marketlens.sources.report_store import ReportStore

# Superset schema of all published reports. Columns missing from a report are read as null.
PUBLISHED_COLUMNS = """
    ccy string, rank bigint, generated_on date, reason string, sku string, asin string,
    return_count bigint, pct_of_count decimal(5,1), total_refunded decimal(18,2),
    units decimal(20,1), top_reason string, marketplace string, last_return string,
    is_top3 boolean, item_id string, market_place string, listing_id string, mixed_ccy boolean,
    total_returns bigint, nad_count bigint, pct_nad decimal(5,1), nad_refund decimal(18,2),
    title string, list_price decimal(18,2), list_currency string, product_type string,
    listing_link string, badge int"""


def read_live_reports(store: ReportStore, names: Sequence[str]) -> DataFrame:
    """Union the named reports, adding ``report`` and ``subject``. Unpublished reports are empty."""
    return union_reports({name: store.read(name, PUBLISHED_COLUMNS) for name in names})


def diff_last_refresh(store: ReportStore, name: str) -> DataFrame:
    """Return a report's rows and cells changed by the last refresh, to help decide on a rollback."""
    previous_df = store.previous().read(name)
    current_df = store.read(name).drop("generated_on")
    return diff_snapshots(previous_df, current_df, REPORT_KEYS[name]).drop("allowed")
