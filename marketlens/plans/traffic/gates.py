"""Health gates for Amazon listings: ordered checks whose first failure shows what to fix first."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    struct,
    to_json,
    when,
)

from marketlens.functions.channels import AMAZON
from marketlens.functions.columns import is_true, recode
from marketlens.functions.measures import percent, total
from marketlens.functions.money import cents, rounded_total
from marketlens.functions.periods import Period
from marketlens.operators.aggregates import with_group_totals
from marketlens.operators.filters import filter_by_period
from marketlens.operators.joins import merge_totals, drop_null_keys
from marketlens.plans.listings.catalogue import get_valid_listings
from marketlens.plans.sales.lines import filter_completed
from marketlens.plans.traffic.segments import FUNNEL_STEPS
from marketlens.session import materialize

AMAZON_LISTING_KEY = ["asin", "market_place", "sub_source"]

# Gate ID -> (gate name, action label assigned on failure), in evaluation order.
GATES = {
    "G0": ("Compliance", "COMPLIANCE"),
    "G1": ("Relevancy", "DISCOVERY"),
    "G2": ("Visibility", "DISCOVERY"),
    "G3": ("CTR", "REPAIR"),
    "G4": ("CVR", "REPAIR"),
    "G4.5": ("Believability", "REPAIR"),
    "G5": ("Scale", "REPAIR"),
}
ALL_PASSED_LABEL = "SCALER"


@dataclass(frozen=True)
class GateThresholds:
    """Thresholds for the health gates and for flagging declining top performers."""

    min_query_impressions: int = 1000
    max_session_drop_pct: float = 15
    max_return_rate_pct: float = 5
    max_rank_slip: int = 20
    fading_session_drop_pct: float = 10
    champion_cvr_pct: float = 3


DEFAULT_THRESHOLDS = GateThresholds()


def compute_listing_metrics(
    traffic: DataFrame,
    listings: DataFrame,
    order_lines: DataFrame,
    returns: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute the gate metrics for each listing with traffic in ``period``. Rates are percentages.

    Sessions and sales rank are compared with the preceding period of the same length. Click-through
    and conversion rates are benchmarked against the listing's category.
    """
    sales_metrics = _compute_sales_metrics(listings, order_lines, returns, period)
    metrics = (
        _compute_traffic_metrics(traffic, period)
        .join(sales_metrics, AMAZON_LISTING_KEY, "left")
        .fillna(0, sales_metrics.drop(*AMAZON_LISTING_KEY).columns)
    )
    category_totals = {f"category_{step}": F.sum(step) for step in FUNNEL_STEPS}
    session_delta = col("sessions") - col("previous_sessions")
    derived_metrics = {
        "session_change": percent(session_delta, "previous_sessions"),
        "ctr": percent("clicks", "impressions"),
        "benchmark_ctr": percent("category_clicks", "category_impressions"),
        "cvr": percent("conversions", "clicks"),
        "benchmark_cvr": percent("category_conversions", "category_clicks"),
        "return_rate": percent("return_count", "units"),
        "rank_slip": col("sales_rank") - col("previous_sales_rank"),
    }
    with_category_totals = with_group_totals(
        materialize(metrics), ["category_name"], category_totals
    )
    return with_category_totals.withColumns(derived_metrics).drop(*category_totals)


def evaluate_gates(
    metrics: DataFrame, thresholds: GateThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the first failed ``gate``, its ``label``, the ``gates_passed`` count and ``results``.

    ``results`` lists the passed gates as JSON. A null metric never fails a gate.
    """
    failure_conditions = {
        "G0": col("live_offers") == 0,
        "G1": col("query_impressions") < thresholds.min_query_impressions,
        "G2": col("session_change") < -thresholds.max_session_drop_pct,
        "G3": col("ctr") < col("benchmark_ctr"),
        "G4": col("cvr") < col("benchmark_cvr"),
        "G4.5": col("return_rate") > thresholds.max_return_rate_pct,
        "G5": col("rank_slip") > thresholds.max_rank_slip,
    }
    all_gates = array(
        *[
            struct(lit(gate).alias("gate_id"), lit(name).alias("gate_name"))
            for gate, (name, _) in GATES.items()
        ]
    )
    passed_count = recode(
        "gate", {gate: index for index, gate in enumerate(GATES)}, len(GATES)
    )
    first_failure = coalesce(*[when(failure_conditions[gate], gate) for gate in GATES])
    return metrics.withColumn("gate", first_failure).withColumns(
        {
            "label": recode(
                "gate",
                {gate: label for gate, (_, label) in GATES.items()},
                ALL_PASSED_LABEL,
            ),
            "gates_passed": passed_count,
            "results": to_json(F.slice(all_gates, 1, passed_count)),
        }
    )


def is_declining_top_performer(
    thresholds: GateThresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Return a predicate for listings with a high conversion rate but declining sessions."""
    is_declining = (col("previous_sessions") > 0) & (
        col("session_change") < -thresholds.fading_session_drop_pct
    )
    has_high_cvr = (col("clicks") > 0) & (col("cvr") > thresholds.champion_cvr_pct)
    return is_true(is_declining & has_high_cvr)


def summarize_gate_failures(
    gate_results: DataFrame, thresholds: GateThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count listings and declining top performers and sum sales by marketplace, owner and gate."""
    gate = coalesce("gate", lit(f"NONE ({ALL_PASSED_LABEL})")).alias("gate")
    return gate_results.groupBy("market_place", "owner", gate, "gates_passed").agg(
        count("*").alias("listing_count"),
        count_if(is_declining_top_performer(thresholds)).alias("dying_champions"),
        rounded_total("revenue").alias("revenue"),
        F.sum("order_lines").alias("order_lines"),
    )


def build_watchlists(
    gate_results: DataFrame, thresholds: GateThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per listing and matching ``watchlist``, with the key metric as ``figure``.

    Return rate and sales rank are checked regardless of the first failed gate, so a listing can
    appear on several watchlists.
    """
    watchlist_rules = {
        "scalers": (col("gate").isNull(), "cvr"),
        "losing_sessions": (col("gate") == "G2", "session_change"),
        "low_ctr": (col("gate") == "G3", "ctr"),
        "high_returns": (
            col("return_rate") > thresholds.max_return_rate_pct,
            "return_rate",
        ),
        "worsening_rank": (col("rank_slip") > thresholds.max_rank_slip, "rank_slip"),
        "dying_champions": (is_declining_top_performer(thresholds), "cvr"),
    }
    entries = [
        when(
            condition,
            struct(
                lit(name).alias("watchlist"),
                col(metric_col).cast("double").alias("figure"),
            ),
        )
        for name, (condition, metric_col) in watchlist_rules.items()
    ]
    memberships = inline(array_compact(array(*entries)))
    return gate_results.select(
        *AMAZON_LISTING_KEY, "owner", "category_name", "gate", memberships
    )


def _compute_sales_metrics(
    listings: DataFrame, order_lines: DataFrame, returns: DataFrame, period: Period
) -> DataFrame:
    live_offers = (
        get_valid_listings(listings, AMAZON)
        .where((col("status") == "active") & (col("quantity") > 0))
        .withColumnRenamed("ref_id", "asin")
        .select(*AMAZON_LISTING_KEY, lit(1).alias("live_offers"))
    )
    period_sales = (
        filter_completed(order_lines, AMAZON, period)
        .withColumnsRenamed({"order_sub_source": "sub_source", "quantity": "units"})
        .withColumns({"revenue": cents("order_total"), "order_lines": lit(1)})
        .select(*AMAZON_LISTING_KEY, "revenue", "units", "order_lines")
    )
    period_returns = filter_by_period(returns, "request_date", period).select(
        *AMAZON_LISTING_KEY, lit(1).alias("return_count")
    )
    return merge_totals([live_offers, period_sales, period_returns], AMAZON_LISTING_KEY)


def _compute_traffic_metrics(traffic: DataFrame, period: Period) -> DataFrame:
    combined_period = Period(
        Period.days_before(period.start, period.days).start, period.end
    )
    amazon_traffic = filter_by_period(traffic, "date", combined_period).where(
        col("which_channel") == AMAZON
    )
    is_current = period.contains("date")

    def current_value(col_name: str) -> Column:
        return when(is_current, col(col_name))

    def previous_value(col_name: str) -> Column:
        return when(~is_current, col(col_name))

    return (
        drop_null_keys(
            amazon_traffic.withColumnRenamed("ref_id", "asin"), AMAZON_LISTING_KEY
        )
        .groupBy(*AMAZON_LISTING_KEY)
        .agg(
            count_if(is_current).alias("traffic_rows"),
            F.min(current_value("category_name")).alias("category_name"),
            F.min(lower(current_value("user_name"))).alias("owner"),
            total(current_value("impression")).alias("impressions"),
            total(current_value("click")).alias("clicks"),
            total(current_value("conversion"))
            .cast("decimal(18,2)")
            .alias("conversions"),
            total(current_value("query_impression")).alias("query_impressions"),
            total(current_value("session_count")).alias("sessions"),
            total(previous_value("session_count")).alias("previous_sessions"),
            F.min(current_value("bsr")).alias("sales_rank"),
            F.min(previous_value("bsr")).alias("previous_sales_rank"),
        )
        .where(col("traffic_rows") > 0)
        .withColumn("period_start", lit(period.start))
    )
