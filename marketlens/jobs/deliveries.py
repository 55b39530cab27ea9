"""Load CSV deliveries of returns into a table that holds the latest record for each return."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    sha2,
)
from pyspark.sql.types import StructType

from marketlens.functions.columns import any_of
from marketlens.functions.money import UNSPECIFIED
from marketlens.operators.upsert import with_audit_dates, upsert
from marketlens.session import materialize
from marketlens.sources.csv_files import load_csv
from marketlens.sources.run_log import RunLog
from marketlens.sources.stored_table import StoredTable, id_block

log = logging.getLogger(__name__)

DELIVERY_COLUMNS = """
    id bigint, order_id string, request_date date, currency string, qty bigint,
    refunded_amount decimal(18,2), comments string"""
DEFAULTS = {"currency": UNSPECIFIED, "qty": 0}
REQUIRED_COLUMNS = ("id", "order_id", "request_date")


class InvalidLoadError(Exception):
    """Raised when a load would produce duplicate ids or missing values; the table is unchanged."""


@dataclass(frozen=True)
class LoadCounts:
    """Inserted, updated and rejected row counts for a delivery."""

    inserted: int
    updated: int
    rejected: int


class DeliveredReturns:
    """Manages the returns table, rejected rows and load log stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.table = StoredTable(spark, f"{root}/returns", "id_block", id_block())
        self.rejected = StoredTable(
            spark, f"{root}/rejected", "key", sha2("delivery", 256)
        )
        self.loads = RunLog(
            spark,
            f"{root}/load_log",
            "delivery string, loaded_on date, inserted bigint, updated bigint, rejected bigint",
        )

    def load(self, path: str, loaded_on: date) -> LoadCounts:
        """Upsert the delivery at ``path`` by id. The upsert is idempotent."""
        schema = StructType.fromDDL(DELIVERY_COLUMNS)
        # Materialize to parse once: CSV reads are slow, and detecting a bad row needs all fields.
        parsed = materialize(
            load_csv(self.spark, path, schema, DEFAULTS, REQUIRED_COLUMNS)
        )
        is_rejected = col("rejection").isNotNull()

        rejected = parsed.where(is_rejected).select(
            lit(path).alias("delivery"),
            lit(loaded_on).alias("loaded_on"),
            "rejection",
            "delivered.*",
        )
        self.rejected.replace_partitions(rejected, [sha256(path.encode()).hexdigest()])

        updates = with_audit_dates(
            parsed.where(~is_rejected).select(*schema.names), loaded_on
        )
        affected_partitions = self.table.partitions_of(updates)
        merged = upsert(
            self.table.read(affected_partitions, updates.schema), updates, ["id"]
        )
        action_counts = dict(merged.groupBy("action").count().collect())
        self.table.replace_partitions(
            merged.drop("action"), affected_partitions, verify=_validate_rows
        )

        counts = LoadCounts(
            action_counts.get("inserted", 0),
            action_counts.get("updated", 0),
            rejected.count(),
        )
        log.info("loaded %s: %s", path, counts)
        self.loads.append(
            [{"delivery": path, "loaded_on": loaded_on, **asdict(counts)}]
        )
        return counts


def _validate_rows(rows: DataFrame) -> None:
    """Raise if there are duplicate ids or nulls in required columns.

    Validating only the rewritten partitions is enough, as an id always maps to the same partition.
    """
    duplicate_count, incomplete_count = rows.agg(
        count("id") - count_distinct("id"),
        count_if(any_of(map(isnull, REQUIRED_COLUMNS))),
    ).first()
    if duplicate_count or incomplete_count:
        raise InvalidLoadError(
            f"{duplicate_count} repeated ids and {incomplete_count} rows without a required value"
        )
