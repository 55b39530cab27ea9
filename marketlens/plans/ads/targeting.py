"""Amazon campaign performance by keyword, search term and targeted ASIN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from marketlens.functions.channels import AMAZON
from marketlens.functions.columns import recode
from marketlens.operators.filters import filter_by_conditions
from marketlens.operators.joins import lookup
from marketlens.plans.ads.entities import CAMPAIGN_KEY, get_current_campaigns
from marketlens.plans.ads.metrics import METRICS, aggregate_metrics, with_rates

TARGETING_GRAINS = ("keyword", "search_term", "asin_target")

# Match type to targeting mode: manual (chosen by the seller) or auto (chosen by Amazon).
TARGETING_MODES = {
    "BROAD": "manual",
    "PHRASE": "manual",
    "EXACT": "manual",
    "TARGETING_EXPRESSION": "auto",
    "TARGETING_EXPRESSION_PREDEFINED": "auto",
}

# Targeting expressions used by automatic campaigns.
AUTO_EXPRESSIONS = ("close-match", "loose-match", "substitutes", "complements")


def filter_targeting_rows(
    performance: DataFrame,
    record_type: str | None = None,
    targeting: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Return Amazon targeting rows, optionally filtered by grain, mode or triggering keyword."""
    return filter_by_conditions(
        performance.withColumn("targeting", recode("match_type", TARGETING_MODES)),
        equal={
            "source": AMAZON,
            "record_type": record_type or TARGETING_GRAINS,
            "targeting": targeting,
            "keyword_text": keyword,
        },
    )


def aggregate_by_term(df: DataFrame, ppc: DataFrame) -> DataFrame:
    """Aggregate metrics by campaign and term, splitting search terms by triggering keyword."""
    term_columns = ["term", "keyword_text", "match_type", "targeting"]
    totals = aggregate_metrics(
        df, ["record_type", "marketplace", *CAMPAIGN_KEY, *term_columns]
    )
    enriched = lookup(totals, get_current_campaigns(ppc, AMAZON), CAMPAIGN_KEY).select(
        "record_type",
        "marketplace",
        col("parent_id").alias("campaign_id"),
        *term_columns,
        "campaign_name",
        *METRICS,
    )
    return with_rates(enriched).withColumn("converting", col("orders") > 0)


def aggregate_by_auto_expression(df: DataFrame) -> DataFrame:
    """Aggregate metrics across campaigns by auto-targeting expression and search term or ASIN."""
    is_auto_targeted = col("keyword_text").isin(*AUTO_EXPRESSIONS)
    auto_rows = df.where(is_auto_targeted & (col("record_type") != "keyword"))
    keys = [
        "record_type",
        "marketplace",
        col("keyword_text").alias("expression"),
        "term",
    ]
    return with_rates(aggregate_metrics(auto_rows, keys))


def aggregate_by_match_type(df: DataFrame) -> DataFrame:
    """Aggregate keyword metrics and count distinct keywords by marketplace and match type."""
    keys = ["marketplace", "match_type"]
    keywords = df.where(col("record_type") == "keyword")
    totals = aggregate_metrics(
        keywords, keys, count_distinct("term").alias("keyword_count")
    )
    return with_rates(totals, ["acos", "roas", "ctr", "cpc"])
