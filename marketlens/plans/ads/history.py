"""Advertising change history: diffs between daily snapshots and bidding rule actions.

A snapshot captures the state at the end of the previous day, so changes are dated to that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    inline,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from marketlens.functions.channels import AMAZON
from marketlens.functions.columns import any_of, is_true, alias_all
from marketlens.functions.measures import total
from marketlens.functions.money import MONEY_TYPE, cents, rounded_total
from marketlens.functions.periods import ONE_DAY, Period
from marketlens.operators.comparison import diff_struct_fields
from marketlens.operators.filters import filter_by_period, filter_by_conditions
from marketlens.operators.joins import lookup, drop_null_keys
from marketlens.operators.ranking import deduplicate_by_key
from marketlens.plans.ads.entities import (
    CAMPAIGN_KEY,
    NO_ENTITY_ID,
    get_current_campaigns,
)
from marketlens.plans.ads.metrics import (
    COUNT_METRICS,
    METRICS,
    filter_campaign_grain,
    aggregate_metrics,
)

ENTITY_KEY = (
    "source",
    "sub_source_id",
    "marketplace_id",
    "record_main_type",
    "parent_id",
    "child_id",
)

# Maps each change-tracked field to the Amazon entity types it applies to.
TRACKED_FIELDS = {
    "status": ("campaign", "ad_group", "ad"),
    "bid": ("campaign", "ad_group"),
}

ACTIVE_STATUS = "active"
ACTION_KEY = (
    "source",
    "parent_id",
    "child_id",
    "action_type",
    "status",
    "action_datetime",
)


def select_tracked_rows(snapshots: DataFrame) -> DataFrame:
    """Select the Amazon rows and the columns needed for change detection."""
    amazon_snapshots = drop_null_keys(snapshots, ["snapshot_date"]).where(
        col("source") == AMAZON
    )
    return amazon_snapshots.select(
        *ENTITY_KEY, "snapshot_date", "ppc_etl_id", "record_status", "bid"
    )


def get_latest_entity_state(snapshots: DataFrame) -> DataFrame:
    """Return each entity's last loaded record from the latest snapshot that contains it."""
    return deduplicate_by_key(
        snapshots, ENTITY_KEY, [desc("snapshot_date"), desc("ppc_etl_id")]
    )


def detect_changes_in_period(snapshots: DataFrame, period: Period) -> DataFrame:
    """Run :func:`detect_entity_changes` for ``period``, first deduplicating older snapshots by entity."""
    tracked_rows = select_tracked_rows(snapshots)
    snapshot_period = Period(
        period.start + ONE_DAY, period.end and period.end + ONE_DAY
    )
    baseline = get_latest_entity_state(
        tracked_rows.where(col("snapshot_date") < lit(snapshot_period.start))
    )
    return detect_entity_changes(
        baseline.unionByName(
            filter_by_period(tracked_rows, "snapshot_date", snapshot_period)
        )
    )


def detect_entity_changes(snapshots: DataFrame) -> DataFrame:
    """Return a row per tracked field that changed since the entity's previous snapshot, of any age.

    Reruns duplicate entities within a snapshot, so only the last loaded record is kept. This leaves
    at most one row per entity per day, which keeps the window partitions small.
    """
    daily_snapshots = deduplicate_by_key(
        select_tracked_rows(snapshots),
        [*ENTITY_KEY, "snapshot_date"],
        [desc("ppc_etl_id")],
    )
    state = struct(col("record_status").alias("status"), "bid")
    previous_state = lag("after").over(
        Window.partitionBy(*ENTITY_KEY).orderBy("snapshot_date")
    )
    differences = diff_struct_fields(col("before"), col("after"), list(TRACKED_FIELDS))
    is_tracked = any_of(
        (col("column_name") == field) & col("record_main_type").isin(*entity_types)
        for field, entity_types in TRACKED_FIELDS.items()
    )
    bid_change = when(col("column_name") == "bid", col("after.bid") - col("before.bid"))
    return (
        daily_snapshots.withColumn("after", state)
        .withColumn("before", previous_state)
        .where(col("before") != col("after"))
        .select("*", inline(differences))
        .where(is_tracked)
        .select(
            *ENTITY_KEY,
            col("column_name").alias("field"),
            date_sub("snapshot_date", 1).alias("changed_at"),
            "old_value",
            "new_value",
            bid_change.cast(MONEY_TYPE).alias("bid_change"),
        )
    )


def with_campaign_name(df: DataFrame, ppc: DataFrame) -> DataFrame:
    """Add the current ``campaign_name`` for ``parent_id``, or null if no campaign matches."""
    return lookup(df, get_current_campaigns(ppc), CAMPAIGN_KEY).select(
        *df.columns, "campaign_name"
    )


def find_campaign_activations(ppc: DataFrame) -> DataFrame:
    """Return a row for each time an existing Amazon campaign became active."""
    campaigns = filter_by_conditions(
        ppc, equal={"source": AMAZON, "record_main_type": "campaign"}
    )
    snapshot_keys = [*CAMPAIGN_KEY, "snapshot_date"]
    is_active = is_true(col("record_status") == ACTIVE_STATUS)
    was_active = lag(is_active).over(
        Window.partitionBy(*CAMPAIGN_KEY).orderBy("snapshot_date")
    )
    return (
        deduplicate_by_key(
            drop_null_keys(campaigns, snapshot_keys),
            snapshot_keys,
            [desc("ppc_etl_id")],
        )
        .withColumn("activated", is_active & ~was_active)
        .where("activated")
        .select(
            *CAMPAIGN_KEY,
            date_sub("snapshot_date", 1).alias("changed_at"),
            col("record_name").alias("campaign_name"),
        )
    )


def compute_change_impact(
    changes: DataFrame, performance: DataFrame, days: int = 7
) -> DataFrame:
    """Aggregate campaign metrics from the date of each distinct change through ``days`` days later.

    Exploding each change into one row per date turns a range join into an equi-join on daily totals.
    """
    join_keys = [*CAMPAIGN_KEY, "date"]
    impact_dates = sequence(col("changed_at"), date_add("changed_at", days))
    daily_metrics = (
        changes.distinct()
        .withColumn("date", explode(impact_dates))
        .join(
            aggregate_metrics(filter_campaign_grain(performance), join_keys),
            join_keys,
            "left",
        )
    )
    return aggregate_metrics(
        daily_metrics, changes.columns, count("impressions").alias("days_with_data")
    )


def get_automation_actions(ppc: DataFrame, period: Period) -> DataFrame:
    """Return the bidding rule actions in ``period``, keeping the latest log entry for each."""
    log_entries = (
        ppc.select(
            *CAMPAIGN_KEY, "child_id", "ppc_etl_id", posexplode("automation_log")
        )
        .select(*CAMPAIGN_KEY, "child_id", "ppc_etl_id", "pos", "col.*")
        .where(period.contains("action_datetime"))
    )
    return deduplicate_by_key(
        log_entries, ACTION_KEY, [desc("ppc_etl_id"), desc("pos")]
    ).select(
        *ACTION_KEY,
        "rule_triggered",
        "old_value",
        "new_value",
        (_parse_number("new_value") - _parse_number("old_value"))
        .cast(MONEY_TYPE)
        .alias("value_change"),
        is_true(col("applied_by") == NO_ENTITY_ID).alias("automated"),
    )


def with_prior_metrics(
    actions: DataFrame, performance: DataFrame, lookback_days: Sequence[int]
) -> DataFrame:
    """Add campaign or ad group metrics for each lookback window preceding the action date.

    Columns are named like ``spend_7d`` and computed once per entity and action date.
    """
    entity_keys = [*CAMPAIGN_KEY, "child_id"]
    ad_group_rows = performance.where(
        (col("record_type") == "ad") & (col("child_id") != NO_ENTITY_ID)
    )
    campaign_rows = filter_campaign_grain(performance).withColumn(
        "child_id", lit(NO_ENTITY_ID)
    )
    daily_metrics = aggregate_metrics(
        ad_group_rows.union(campaign_rows), [*entity_keys, "date"]
    )

    dated_actions = actions.withColumn("acted_on", col("action_datetime").cast("date"))
    entity_date_keys = [*entity_keys, "acted_on"]
    lookback_sums = {
        f"{name}_{days}d": (total if name in COUNT_METRICS else rounded_total)(
            when(col("days_back") <= days, col(name))
        )
        for days in lookback_days
        for name in METRICS
    }
    prior_metrics = (
        dated_actions.select(*entity_date_keys)
        .distinct()
        .withColumn("days_back", explode(sequence(lit(1), lit(max(lookback_days)))))
        .withColumn("date", date_sub("acted_on", "days_back"))
        .join(daily_metrics, [*entity_keys, "date"])
        .groupBy(*entity_date_keys)
        .agg(*alias_all(lookback_sums))
    )
    return (
        lookup(dated_actions, prior_metrics, entity_date_keys)
        .select(*actions.columns, *lookback_sums)
        .fillna(0, list(lookback_sums))
    )


def _parse_number(name: str) -> Column:
    """Parse a free-text log value as a number; return null for text such as statuses or remarks."""
    return when(col(name).rlike(r"\A-?[0-9]{1,8}(\.[0-9]+)?\z"), cents(name))
