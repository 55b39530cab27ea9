"""Named queries on returns. "Recent" means the report window: three months before the run date.

Where supported, ``start`` (inclusive) and ``end`` (exclusive) filter by request date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, desc_nulls_last, lit

from marketlens.functions.channels import AMAZON
from marketlens.functions.measures import whole_units
from marketlens.functions.money import cents, rounded_total
from marketlens.functions.periods import Period
from marketlens.operators.filters import (
    filter_by_period,
    filter_by_date_range,
    filter_by_conditions,
)
from marketlens.operators.joins import union_with_label, drop_null_keys
from marketlens.operators.ranking import with_pagination, with_rank
from marketlens.plans.listings.identity import build_sku_groups
from marketlens.plans.returns import (
    ledger,
    mismatch,
    normalize,
    orders,
    reports,
    summaries,
)
from marketlens.plans.returns.bridge import with_first_sku
from marketlens.plans.returns.normalize import (
    load_all_returns,
    recent_amazon,
    recent_ebay,
)
from marketlens.plans.sales.lines import filter_completed
from marketlens.session import new_scratch_path
from marketlens.settings import DEFAULT_RUN_DATE
from marketlens.sources.csv_files import export_csv, read_exported_csv
from marketlens.sources.tables import Tables


def amazon_return_reasons(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank the reasons for recent Amazon returns by refund amount, per currency."""
    return reports.build_report(
        reports.AMAZON_REASONS, Tables(spark, data_dir), run_date
    )


def ebay_return_reasons(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank the reasons for recent eBay returns by refund amount, per currency."""
    return reports.build_report(reports.EBAY_REASONS, Tables(spark, data_dir), run_date)


def amazon_return_skus(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank Amazon SKUs by recent refunds, with their top reason and marketplace."""
    return reports.build_report(reports.AMAZON_SKUS, Tables(spark, data_dir), run_date)


def ebay_return_skus(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank eBay SKUs by recent refunds, allocating each return across its order item's SKUs."""
    return reports.build_report(reports.EBAY_SKUS, Tables(spark, data_dir), run_date)


def amazon_mismatch_candidates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find Amazon listings to review because their SKU has not-as-described returns."""
    return reports.build_report(
        reports.AMAZON_MISMATCHES, Tables(spark, data_dir), run_date
    )


def ebay_mismatch_candidates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find eBay listings to review because their SKU has not-as-described returns."""
    return reports.build_report(
        reports.EBAY_MISMATCHES, Tables(spark, data_dir), run_date
    )


def report_kpis(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    min_returns: int = 2,
) -> DataFrame:
    """Compute KPIs for the four main reports, using rows with at least ``min_returns`` returns."""
    report_totals = reports.build_main_report_totals(Tables(spark, data_dir), run_date)
    return reports.compute_report_kpis(
        report_totals.where(col("return_count") >= min_returns)
    )


def filtered_report_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    ccy: str = "GBP",
    reason: str | None = None,
    min_refund: Decimal = Decimal("5.00"),
    max_refund: Decimal = Decimal("5000.00"),
    min_returns: int = 1,
    page_size: int = 25,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the Amazon SKU report for one currency as paginated CSV, latest returns first.

    The rank and top-three flag come from the unfiltered report. Returns the exported CSV as a
    DataFrame.
    """
    report = amazon_return_skus(spark, data_dir, run_date)
    filtered = reports.filter_report(
        report, ccy, reason, min_refund, max_refund, min_returns
    )
    export_columns = [
        "sku",
        "asin",
        "rank",
        "is_top3",
        "return_count",
        "total_refunded",
        "last_return",
    ]
    latest_first = [desc("last_return"), "rank"]
    paginated = with_pagination(filtered, latest_first, page_size).select(
        "position", "page", *export_columns
    )
    path = output_dir or new_scratch_path(spark, "report-export")
    # Pagination already range-partitioned the rows, so each file holds a contiguous range.
    export_csv(paginated.sortWithinPartitions("position"), path)
    return read_exported_csv(spark, path, paginated.schema)


def badge_threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    min_counts: Sequence[int] = (1, 2, 3, 5),
    min_pcts: Sequence[int] = (0, 20, 40, 60),
) -> DataFrame:
    """Count the mismatch candidates flagged as urgent under each combination of thresholds."""
    tables = Tables(spark, data_dir)
    amazon = recent_amazon(tables, run_date)
    ebay = recent_ebay(tables, run_date)
    candidates = {
        "amazon": mismatch.count_amazon_nad_returns(amazon),
        "ebay": mismatch.count_ebay_nad_returns(ebay, tables.order_transaction),
    }
    sensitivity_by_channel = {
        channel: mismatch.compute_threshold_sensitivity(df, min_counts, min_pcts)
        for channel, df in candidates.items()
    }
    return union_with_label(sensitivity_by_channel, "channel")


def return_reason_spread(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    ccy: str = "GBP",
) -> DataFrame:
    """Measure how widely each Amazon return reason is spread across SKUs."""
    returns = recent_amazon(Tables(spark, data_dir), run_date)
    return summaries.compute_reason_spread(returns.where(col("currency") == ccy))


def return_true_cost(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    ccy: str = "GBP",
) -> DataFrame:
    """Compute the total cost (refunds plus return postage) of each Amazon return reason."""
    returns = recent_amazon(Tables(spark, data_dir), run_date)
    return summaries.compute_total_return_cost(returns.where(col("currency") == ccy))


def ebay_open_returns(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize the count and refund amount of recent eBay returns that are still open."""
    return summaries.summarize_open_returns(
        recent_ebay(Tables(spark, data_dir), run_date)
    )


def ebay_buyer_comments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    sku: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """List buyer comments on the top recent eBay returns by amount, optionally for one SKU."""
    tables = Tables(spark, data_dir)
    returns = recent_ebay(tables, run_date)
    lines = tables.order_transaction
    if sku is None:
        # Apply the limit first so that only the top returns need a SKU lookup.
        top_returns = with_first_sku(
            summaries.get_top_comments_by_amount(returns, limit), lines
        )
    else:
        sku_returns = with_first_sku(returns, lines).where(col("sku") == sku)
        top_returns = summaries.get_top_comments_by_amount(sku_returns, limit)
    return top_returns.select(
        "id",
        "rank",
        "sku",
        "reason",
        col("return_date").alias("on_date"),
        col("amount").alias("seller_refund_amount"),
        "seller_currency",
        "comments",
    )


def amazon_buyer_comments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    sku: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """List buyer comments on the top recent Amazon returns by amount, optionally for one SKU."""
    returns = filter_by_conditions(
        recent_amazon(Tables(spark, data_dir), run_date), equal={"sku": sku}
    )
    return summaries.get_top_comments_by_amount(returns, limit).select(
        "id",
        "rank",
        "sku",
        "asin",
        "reason",
        "return_date",
        "amount",
        "currency",
        "comments",
    )


def unified_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all Amazon, eBay and Shopify returns into a common schema."""
    return load_all_returns(Tables(spark, data_dir)).select(
        "channel",
        "id",
        "return_date",
        "order_id",
        "sub_source",
        "raw_reason",
        "reason",
        "ccy",
        "refund",
        col("amount").isNotNull().alias("refund_known"),
        coalesce(whole_units("quantity"), lit(0)).alias("units"),
    )


def monthly_returns_summary(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("sub_source",),
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate returns and refunds by month, channel, currency and store.

    ``by`` also accepts ``reason``, ``market_place`` or ``listing_id``.
    """
    dated_returns = drop_null_keys(
        load_all_returns(Tables(spark, data_dir)), ["return_date"]
    )
    return summaries.summarize_returns(
        filter_by_date_range(dated_returns, "return_date", start, end), [*by, "month"]
    )


def returns_breakdown(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate recent returns by channel, marketplace, store and owner; write the detail rows."""
    tables = Tables(spark, data_dir)
    lines = tables.order_transaction
    amazon = orders.build_return_details(recent_amazon(tables, run_date), lines, "asin")
    ebay = orders.build_return_details(recent_ebay(tables, run_date), lines, "item_id")
    details = amazon.unionByName(ebay)
    path = output_dir or new_scratch_path(spark, "return-details")
    details.write.parquet(path)
    return orders.aggregate_return_details(
        spark.read.schema(details.schema).parquet(path)
    )


def amazon_refund_ledger(
    spark: SparkSession, data_dir: str, keep_unposted: bool = True
) -> DataFrame:
    """Break down Amazon's ledger amounts for each returned item by charge type."""
    tables = Tables(spark, data_dir)
    return ledger.build_refund_ledger(
        tables.amazon_returns, tables.order_expenses, keep_unposted
    )


def refund_detail_extract(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    sku: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export recent Amazon returns and their refund posting dates as a CSV extract for finance.

    Returns the exported CSV as a DataFrame.
    """
    tables = Tables(spark, data_dir)
    recent_returns = filter_by_period(
        tables.amazon_returns, "request_date", normalize.get_report_window(run_date)
    )
    extract = ledger.build_refund_detail(
        filter_by_conditions(recent_returns, equal={"sku": sku}), tables.order_expenses
    )
    path = output_dir or new_scratch_path(spark, "refund-extract")
    export_csv(extract, path)
    return read_exported_csv(spark, path, extract.schema)


def sku_return_rate(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 90,
) -> DataFrame:
    """Compute the share of each SKU's completed orders in the last ``days`` days with a return."""
    tables = Tables(spark, data_dir)
    lines = filter_completed(
        tables.order_transaction, period=Period.lookback(run_date, days=days)
    )
    return orders.compute_order_return_rate(lines, load_all_returns(tables))


def amazon_unit_return_rate(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute recent Amazon units returned per 100 sold, grouping aliases of the same SKU."""
    tables = Tables(spark, data_dir)
    lines = filter_completed(
        tables.order_transaction, AMAZON, normalize.get_report_window(run_date)
    )
    sku_groups = build_sku_groups(tables.listing_data)
    return orders.compute_unit_return_rate(
        lines, recent_amazon(tables, run_date), sku_groups
    )


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 30,
) -> DataFrame:
    """Rank returns by order value, limiting non-Amazon returns to the last ``days`` days."""
    tables = Tables(spark, data_dir)
    in_lookback = Period.lookback(run_date, days=days).contains("return_date")
    returns = load_all_returns(tables).where((col("channel") == "amazon") | in_lookback)
    return orders.rank_by_order_value(returns, tables.order_transaction)


def shopify_refunds_per_order(
    spark: SparkSession, data_dir: str, min_events: int = 1
) -> DataFrame:
    """Compute the refund count and refunded share of each Shopify order."""
    tables = Tables(spark, data_dir)
    refunds = normalize.normalize_shopify(tables.order_expenses)
    return orders.aggregate_refunds_by_order(
        refunds, tables.order_transaction, min_events
    )


def top_refunded_orders(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the top ``k`` orders by refund amount, per channel and currency."""
    returns = filter_by_date_range(
        load_all_returns(Tables(spark, data_dir)), "return_date", start, end
    )
    return summaries.top_k_by_refund(returns, "order_id", k)


def most_returned(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Rank Amazon SKUs and eBay orders by return count, so returns with no amount still count."""
    tables = Tables(spark, data_dir)
    amazon = filter_by_date_range(tables.amazon_returns, "request_date", start, end)
    ebay = normalize.normalize_ebay(
        filter_by_date_range(tables.ebay_returns, "request_date", start, end)
    )
    rankings = {
        # A SKU's returns can span several currencies, so no refund total is computed.
        "amazon_skus": summaries.top_k_by_return_count(amazon, ["sku", "asin"], k),
        "ebay_orders": summaries.top_k_by_return_count(
            ebay.withColumnRenamed("return_date", "request_day"),
            ["order_id", "request_day", "ccy"],
            k,
            rounded_total("refund").alias("total_refunded"),
        ),
    }
    key_columns = ["sku", "asin", "order_id", "request_day", "ccy"]
    return union_with_label(rankings, "list_name").select(
        "list_name", "rank", *key_columns, "return_count", "total_refunded"
    )


def ebay_return_listing(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """List the details of every eBay return, numbered from newest to oldest."""
    raw_returns = filter_by_date_range(
        Tables(spark, data_dir).ebay_returns, "request_date", start, end
    )
    details = normalize.filter_current_ebay_rows(raw_returns).select(
        "id",
        "order_id",
        "request_date",
        "reason",
        "comments",
        "return_qty",
        cents("seller_refund_amount").alias("seller_refund_amount"),
        "seller_currency",
        "market_place_code",
    )
    newest_first = [desc_nulls_last("request_date"), desc("id")]
    ranked = with_rank(details, [], newest_first, "position")
    return ranked.select("id", "position", *details.drop("id").columns)


def approx_refund_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate refund percentiles per reason, to tell many small refunds from a few large ones."""
    tables = Tables(spark, data_dir)
    returns = normalize.union_channels(
        normalize.normalize_amazon(tables.amazon_returns),
        normalize.normalize_ebay(tables.ebay_returns),
    )
    return summaries.estimate_refund_percentiles(returns)
