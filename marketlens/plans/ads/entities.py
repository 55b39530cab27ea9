"""Current state of campaigns, ad groups, ads and assets.

The ``ppc`` table contains every entity in each daily snapshot. Joining it directly would multiply
spend by the number of snapshots, so every lookup first deduplicates to the latest record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from marketlens.operators.filters import filter_by_conditions
from marketlens.operators.joins import drop_null_keys
from marketlens.operators.ranking import deduplicate_by_key

# Sentinel for a missing value in the ad tables' ID and name columns.
NO_ENTITY_ID = "0"

# Campaign types that need special handling.
SPONSORED_BRANDS = "SB"
EBAY_CPC_TYPE = "ON_SITE"
EBAY_CPS_TYPE = "COST_PER_SALE"

# Campaign IDs are unique only within a platform.
CAMPAIGN_KEY = ("source", "parent_id")

DESCRIPTION_COLUMNS = ("record_name", "record_subtype", "record_status")


def get_latest_records(
    ppc: DataFrame, keys: Sequence[str], columns: Sequence[str] = DESCRIPTION_COLUMNS
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the last loaded record per key, excluding null keys."""
    records = drop_null_keys(ppc, keys).select(*keys, "ppc_etl_id", *columns)
    return deduplicate_by_key(records, keys, [desc("ppc_etl_id")]).drop("ppc_etl_id")


def get_current_campaigns(ppc: DataFrame, source: int | None = None) -> DataFrame:
    """Return each campaign's key and latest ``campaign_name``, ``campaign_type`` and ``campaign_status``."""
    campaigns = get_latest_records(
        filter_by_conditions(
            ppc, equal={"record_main_type": "campaign", "source": source}
        ),
        CAMPAIGN_KEY,
    )
    return campaigns.toDF(
        *CAMPAIGN_KEY, "campaign_name", "campaign_type", "campaign_status"
    )


def filter_by_campaign_names(campaigns: DataFrame, names: str | None) -> DataFrame:
    """Keep campaigns that exactly match any of the ``|``-separated ``names``, or all if None."""
    allowed_names = (
        None if names is None else [names, *(name.strip() for name in names.split("|"))]
    )
    return filter_by_conditions(campaigns, equal={"campaign_name": allowed_names})
