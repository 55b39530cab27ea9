"""Store reports as JSON partitioned by currency, and publish them atomically as one version."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marketlens.functions.money import currency_label
from marketlens.sources.versions import Version, VersionedFolder, VersionError


def write_report_json(report: DataFrame, path: str, generated_on: date) -> StructType:
    """Write a ranked report as JSON Lines partitioned by currency, and return the record schema.

    Every record has all columns, including ``ccy``, so that a null or nonstandard currency is read
    back as its original value rather than as the partition label.
    """
    output_df = report.withColumn("generated_on", lit(generated_on))
    labeled_df = output_df.withColumn("currency", currency_label("ccy"))
    sorted_df = labeled_df.sortWithinPartitions("currency", "rank")
    sorted_df.write.partitionBy("currency").json(path, ignoreNullFields=False)
    return output_df.schema


def read_report_json(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read :func:`write_report_json` output. Malformed records raise instead of becoming nulls."""
    return spark.read.json(path, schema, mode="FAILFAST", recursiveFileLookup=True)


@dataclass(frozen=True)
class StagedReport:
    """A written but unpublished report. ``row_count`` is measured by reading the files back."""

    folder: str
    schema: StructType
    row_count: int


class ReportStore:
    """Versioned store for the reports under ``root``.

    An instance is pinned to the version that was live when it was created, or that it last
    published, so a reader always sees a consistent snapshot across reports.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: Version | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.versions = VersionedFolder(spark, root)
        self.version = version or self.versions.live()

    def previous(self) -> ReportStore:
        """Return a store for reading the previous version."""
        return ReportStore(self.spark, self.root, self.versions.parent_of(self.version))

    @property
    def generated_on(self) -> date | None:
        """The live version's run date, or None if nothing has been published."""
        iso_date = self.version.info.get("generated_on")
        return date.fromisoformat(iso_date) if iso_date else None

    def __contains__(self, name: str) -> bool:
        return name in self.version.folders

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a live report. If ``schema`` is given, an unpublished report reads as empty."""
        if name not in self:
            if schema is None:
                raise VersionError(f"{name} was never published in {self.root}")
            return read_report_json(self.spark, [], schema)
        schema = schema or StructType.fromJson(
            self.version.info["reports"][name]["schema"]
        )
        return read_report_json(
            self.spark, self.versions.path(self.version.folders[name]), schema
        )

    def row_count(self, name: str) -> int:
        """Return the row count recorded when a live report was published."""
        return self.version.info["reports"][name]["row_count"]

    def stage(self, report: DataFrame, generated_on: date) -> StagedReport:
        """Write a report to a new directory that is not visible to readers until published."""
        folder = self.versions.new_folder()
        path = self.versions.path(folder)
        schema = write_report_json(report, path, generated_on)
        return StagedReport(
            folder, schema, read_report_json(self.spark, path, schema).count()
        )

    def publish(
        self, staged_reports: Mapping[str, StagedReport], generated_on: date
    ) -> Version:
        """Publish the staged reports atomically. Live reports with other names are unchanged."""
        folders = dict(self.version.folders)
        report_metadata = dict(self.version.info.get("reports", {}))
        for name, report in staged_reports.items():
            folders[name] = report.folder
            report_metadata[name] = {
                "row_count": report.row_count,
                "schema": report.schema.jsonValue(),
            }
        version_info = {
            "generated_on": generated_on.isoformat(),
            "reports": report_metadata,
        }
        self.version = self.versions.commit(self.version, folders, version_info)
        return self.version

    def roll_back(self) -> Version:
        """Roll back to the previous version. Raises ``VersionError`` if there is none."""
        self.version = self.versions.roll_back()
        return self.version
