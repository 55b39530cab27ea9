"""Named advertising queries.

Where supported, ``start`` (inclusive) and ``end`` (exclusive) filter by date, and ``store``
filters to a single store on the platform given by ``source``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.periods import Period, add_months
from marketlens.operators.filters import (
    filter_by_period,
    filter_by_date_range,
    filter_by_conditions,
)
from marketlens.plans.ads import history, performance, shopping, targeting
from marketlens.plans.ads.entities import filter_by_campaign_names
from marketlens.settings import DEFAULT_RUN_DATE
from marketlens.sources.tables import Tables


def campaign_performance(
    spark: SparkSession,
    data_dir: str,
    campaign: str | None = None,
    start: date | None = None,
    end: date | None = None,
    source: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return spend, sales and rates per campaign, optionally filtered by ``|``-separated names."""
    tables = Tables(spark, data_dir)
    metrics = _load_filtered_performance(tables, start, end, source, store)
    return filter_by_campaign_names(
        performance.aggregate_by_campaign(metrics, tables.ppc), campaign
    )


def store_ad_performance(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    start: date | None = None,
    end: date | None = None,
    source: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return ad metrics by store, campaign type and bidding strategy, over 30 days by default."""
    tables = Tables(spark, data_dir)
    default_period = Period.days_before(end or run_date, 30)
    metrics = _load_filtered_performance(
        tables, start or default_period.start, default_period.end, source, store
    )
    return performance.aggregate_by_store(metrics, tables.ppc)


def ad_group_asset_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, sales and rates for every ad group, asset group and asset."""
    tables = Tables(spark, data_dir)
    return performance.aggregate_by_group_and_asset(tables.ppc_performance, tables.ppc)


def advertised_product_performance(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = 1,
) -> DataFrame:
    """Return one month's ad metrics by listing and SKU, excluding Amazon Sponsored Brands."""
    tables = Tables(spark, data_dir)
    return performance.aggregate_by_product(
        _load_month_performance(tables, run_date, months_back), tables.ppc
    )


def ad_platform_performance(
    spark: SparkSession,
    data_dir: str,
    strategy: str | None = None,
    start: date | None = None,
    end: date | None = None,
    source: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Compare ad platforms, reporting eBay's per-click and per-sale strategies separately.

    ``strategy`` filters eBay strategies by substring, such as ``Advanced`` or ``CPS``.
    """
    tables = Tables(spark, data_dir)
    platform_totals = performance.aggregate_by_platform(
        _load_filtered_performance(tables, start, end, source, store), tables.ppc
    )
    return filter_by_conditions(platform_totals, containing={"strategy": strategy})


def ad_targeting_performance(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = 2,
    record_type: str | None = None,
    mode: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Return one month's metrics for Amazon keywords, search terms and targeted ASINs by campaign.

    Optionally filter by ``record_type``, targeting ``mode`` (``manual`` or ``auto``), or the
    triggering ``keyword``.
    """
    tables = Tables(spark, data_dir)
    month_metrics = _load_month_performance(tables, run_date, months_back)
    targeting_rows = targeting.filter_targeting_rows(
        month_metrics, record_type, mode, keyword
    )
    return targeting.aggregate_by_term(targeting_rows, tables.ppc)


def auto_targeting_terms(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = 2,
) -> DataFrame:
    """Return the search terms and ASINs matched by each auto-targeting expression in one month."""
    month_metrics = _load_month_performance(
        Tables(spark, data_dir), run_date, months_back
    )
    return targeting.aggregate_by_auto_expression(
        targeting.filter_targeting_rows(month_metrics)
    )


def ad_match_type_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = 2,
) -> DataFrame:
    """Return one month's Amazon keyword metrics by match type: broad, phrase and exact."""
    month_metrics = _load_month_performance(
        Tables(spark, data_dir), run_date, months_back
    )
    return targeting.aggregate_by_match_type(
        targeting.filter_targeting_rows(month_metrics)
    )


def shopping_product_performance(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = 2,
) -> DataFrame:
    """Return one month's Google Shopping metrics by product for active merchants."""
    tables = Tables(spark, data_dir)
    month_metrics = _load_month_performance(tables, run_date, months_back)
    return shopping.aggregate_by_catalogue_product(month_metrics, tables.listing_data)


def shopping_account_performance(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = 2,
) -> DataFrame:
    """Return one month's Google Shopping metrics by ad account and marketplace."""
    product_totals = shopping_product_performance(
        spark, data_dir, run_date, months_back
    )
    return shopping.roll_up_products(product_totals, ["customer_name"])


def campaign_activation_impact(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Return Amazon campaign metrics from each activation date through ``days`` days later."""
    tables = Tables(spark, data_dir)
    impact = history.compute_change_impact(
        history.find_campaign_activations(tables.ppc), tables.ppc_performance, days
    )
    return impact.withColumnRenamed("parent_id", "campaign_id").drop("source", "orders")


def ad_change_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 7,
    field: str | None = None,
    new_value: str | None = None,
) -> DataFrame:
    """Return Amazon status and bid changes from the last ``days`` days, with campaign names."""
    ppc = Tables(spark, data_dir).ppc
    period = Period.days_before(run_date, days)
    filters = {"field": field, "new_value": new_value}
    return history.with_campaign_name(
        filter_by_conditions(history.detect_changes_in_period(ppc, period), filters),
        ppc,
    )


def ad_automation_history(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE, days: int = 7
) -> DataFrame:
    """Return bidding rule actions from the last ``days`` days, with value changes and status."""
    ppc = Tables(spark, data_dir).ppc
    actions = history.get_automation_actions(ppc, Period.days_before(run_date, days))
    return history.with_campaign_name(actions, ppc)


def ad_action_context(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 7,
    spans: Sequence[int] = (30, 7),
) -> DataFrame:
    """Return campaign or ad group metrics for the lookback windows before each bidding rule action."""
    tables = Tables(spark, data_dir)
    actions = history.get_automation_actions(
        tables.ppc, Period.days_before(run_date, days)
    )
    lookback_period = Period.days_before(run_date, days + max(spans))
    metrics = filter_by_period(tables.ppc_performance, "date", lookback_period)
    rule_actions = actions.select(*history.ACTION_KEY, "rule_triggered")
    return history.with_prior_metrics(rule_actions, metrics, spans)


def _load_filtered_performance(
    tables: Tables,
    start: date | None,
    end: date | None,
    source: int | None,
    store: str | None,
) -> DataFrame:
    return performance.filter_by_store(
        filter_by_date_range(tables.ppc_performance, "date", start, end), source, store
    )


def _load_month_performance(
    tables: Tables, run_date: date, months_back: int
) -> DataFrame:
    month = Period.month_of(add_months(run_date, -months_back))
    return filter_by_period(tables.ppc_performance, "date", month)
