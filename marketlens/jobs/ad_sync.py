"""Daily advertising sync that maintains the current state of each entity and a change log."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketlens.functions.periods import ONE_DAY, Period
from marketlens.operators.joins import join_null_safe, drop_null_keys
from marketlens.plans.ads import history
from marketlens.session import run_concurrently
from marketlens.sources.schemas import table_schema
from marketlens.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# Stored datasets. Each run replaces the state and appends one changes and one history folder.
_STATE = "state"
_CHANGES = "changes"
_HISTORY = "history"


class AdSync:
    """Maintains the entity state and change log stored under ``root``.

    A single atomic commit replaces the state, appends to the log and records the applied extracts,
    so a run that fails at any point cannot lose or duplicate a change.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, root)
        self.version = self.versions.live()

    def state(self) -> DataFrame:
        """Return the latest record for every entity ever seen, across all platforms."""
        return self._read(_STATE, table_schema("ppc"))

    def change_log(self) -> DataFrame:
        """Return all changes detected so far, with their detection timestamps."""
        return self._read(_CHANGES, _detect_changes(self.state()).schema)

    def apply(self, extracts: DataFrame, through: date | None = None) -> None:
        """Apply snapshot dates with unprocessed rows, optionally up to and including ``through``.

        Extracts may arrive out of order or in parts, with or without previously applied extracts.
        The resulting change log is the same as if they had all arrived in one batch.
        """
        snapshot_date = col("snapshot_date")
        incoming = drop_null_keys(extracts, ["snapshot_date"]).select(
            table_schema("ppc").names
        )
        if through:
            incoming = incoming.where(snapshot_date <= lit(through))
        applied = self.version.info.get("applied", {})
        unapplied = {
            day: fingerprint
            for day, fingerprint in _extract_fingerprints(incoming)
            if applied.get(day) != fingerprint
        }
        if not unapplied:
            log.info("all extracts are applied already")
            return

        pending = incoming.where(
            snapshot_date.isin(*map(date.fromisoformat, unapplied))
        )
        combined, retained_folders = (
            self.state().unionByName(pending),
            self.version.folders,
        )
        applied_through = self.version.info.get("applied_through", "")
        if min(unapplied) > applied_through:
            # The current state acts as the previous snapshot, which avoids reading the history.
            changes = _detect_changes(combined)
        else:
            log.warning(
                "the extract of %s came late; correcting the log", min(unapplied)
            )
            changes = self._corrected_log(pending, date.fromisoformat(min(unapplied)))
            retained_folders = {
                name: folder
                for name, folder in retained_folders.items()
                if not name.startswith(_CHANGES)
            }

        outputs = {
            _STATE: history.get_latest_entity_state(combined),
            f"{_CHANGES} {self.version.number}": changes,
            f"{_HISTORY} {self.version.number}": history.select_tracked_rows(pending),
        }
        writes = {name: partial(self._write, df) for name, df in outputs.items()}
        folders = {**retained_folders, **run_concurrently(self.spark, writes)}
        progress = {
            "applied": applied | unapplied,
            "applied_through": max(applied_through, *unapplied),
        }
        self.version = self.versions.commit(self.version, folders, progress)
        log.info(
            "applied %d extracts from %s to %s",
            len(unapplied),
            min(unapplied),
            max(unapplied),
        )

    def _corrected_log(self, pending: DataFrame, earliest_date: date) -> DataFrame:
        """Return the full log, recomputed from a late extract. Unchanged rows keep ``detected_at``."""
        new_history = history.select_tracked_rows(pending)
        existing_log = self.change_log()
        affected_period = Period(earliest_date - ONE_DAY)
        recomputed = history.detect_changes_in_period(
            self._read(_HISTORY, new_history.schema).union(new_history), affected_period
        )
        timestamped = join_null_safe(
            recomputed, existing_log, recomputed.columns
        ).withColumn("detected_at", coalesce("detected_at", current_timestamp()))
        return existing_log.where(~affected_period.contains("changed_at")).unionByName(
            timestamped
        )

    def _read(self, dataset: str, schema: StructType) -> DataFrame:
        folders = [
            folder
            for name, folder in self.version.folders.items()
            if name.startswith(dataset)
        ]
        return self.spark.read.schema(schema).parquet(*map(self.versions.path, folders))

    def _write(self, df: DataFrame) -> str:
        folder = self.versions.new_folder()
        df.write.parquet(self.versions.path(folder))
        return folder


def _extract_fingerprints(extracts: DataFrame) -> list[tuple[str, list[int]]]:
    """Return each snapshot date with its row count and row id checksum, to detect added rows."""
    checksum = bit_xor(xxhash64("ppc_etl_id"))
    fingerprints = extracts.groupBy("snapshot_date").agg(count("*"), checksum)
    return [
        (day.isoformat(), fingerprint) for day, *fingerprint in fingerprints.collect()
    ]


def _detect_changes(extracts: DataFrame) -> DataFrame:
    return history.detect_entity_changes(extracts).withColumn(
        "detected_at", current_timestamp()
    )
