"""Partitioned Parquet tables with atomic updates that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, shiftright
from pyspark.sql.types import StructType

from marketlens.functions.columns import ColumnOrName, as_column
from marketlens.functions.text import non_empty
from marketlens.operators.upsert import upsert
from marketlens.sources import files
from marketlens.sources.versions import Version, VersionedFolder, VersionError

NULL_PARTITION_VALUE = "none"

# Version metadata key, set when one folder holds all partitions and is a plain Parquet table.
UNPARTITIONED = "whole_table"

# Row ids follow ingestion order, so a batch spans only a few blocks of 2 ** 20 consecutive ids.
# Block numbers wrap around, which caps the partition count even when ids are sparse.
ID_BLOCK_BITS = 20
NUM_ID_BLOCKS = 4096

# Each task writes one file per partition it has rows for. Above this limit, a shuffle is cheaper.
FILES_PER_TASK = 8


def id_block(column: str = "id") -> Column:
    """Return a partition expression that co-locates rows ingested around the same time."""
    return pmod(shiftright(column, ID_BLOCK_BITS), lit(NUM_ID_BLOCKS))


class StoredTable:
    """A versioned table under ``root``, partitioned as ``<partition_name>=<partition_by value>``.

    An instance is pinned to the version that was live at construction and advances only with its
    own commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_name: str,
        partition_by: ColumnOrName,
    ) -> None:
        self.spark = spark
        self.versions = VersionedFolder(spark, root)
        self.version = self.versions.live()
        self._name = partition_name
        self._value = coalesce(
            non_empty(as_column(partition_by).cast("string")), lit(NULL_PARTITION_VALUE)
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read all or selected partitions. With a ``schema``, a missing table reads as empty."""
        if schema is None:
            if not self.version.number:
                raise VersionError(f"there is no table in {self.versions.root}")
            schema = StructType.fromJson(self.version.info["schema"])
        folders = self.version.folders
        selected_partitions = (
            folders if partitions is None else folders.keys() & partitions
        )
        return self._scan(
            [folders[partition] for partition in sorted(selected_partitions)], schema
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return {value for (value,) in df.select(self._value).distinct().collect()}

    def replace(self, df: DataFrame) -> Version:
        """Overwrite the entire table with ``df``, without a shuffle."""
        folder = self.versions.new_folder()
        return self._commit(
            {}, self._write(df, folder), df.schema, {UNPARTITIONED: folder}
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
        info: Mapping[str, object] | None = None,
    ) -> Version:
        """Overwrite the partitions in ``df``, plus ``partitions`` even if it has no rows for them.

        ``verify`` receives the written data and may raise to abort the commit. ``info`` is
        metadata committed atomically with the data.
        """
        has_few_partitions = 0 < len(partitions) <= FILES_PER_TASK
        written_folders = self._write(
            df, self.versions.new_folder(), regroup=not has_few_partitions
        )
        if verify:
            verify(self._scan(list(written_folders.values()), df.schema))
        retained_folders = {
            p: folder
            for p, folder in self.version.folders.items()
            if p not in partitions
        }
        return self._commit(retained_folders, written_folders, df.schema, info or {})

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> Version:
        """Insert or update rows by ``keys``, which must determine the partition."""
        affected_partitions = self.partitions_of(updates_df)
        merged_df = upsert(
            self.read(affected_partitions, updates_df.schema), updates_df, keys
        )
        return self.replace_partitions(merged_df.drop("action"), affected_partitions)

    def _write(
        self, df: DataFrame, folder: str, regroup: bool = False
    ) -> dict[str, str]:
        if self._name in df.columns:
            raise ValueError(
                f"the partition name {self._name} is also the name of a column"
            )
        with_partition_df = df.withColumn(self._name, self._value)
        # Rebalancing evens out file sizes by coalescing small partitions and splitting skewed ones.
        output_df = (
            with_partition_df.hint("rebalance", self._name)
            if regroup
            else with_partition_df
        )
        output_df.write.partitionBy(self._name).parquet(self.versions.path(folder))
        folder_names = files.list_names(self.spark, self.versions.path(folder))
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}" for name in folder_names
        }

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.versions.path, folders))

    def _commit(
        self,
        retained_folders: Mapping[str, str],
        written_folders: Mapping[str, str],
        schema: StructType,
        info: Mapping[str, object],
    ) -> Version:
        info = {**info, "schema": schema.jsonValue()}
        self.version = self.versions.commit(
            self.version, {**retained_folders, **written_folders}, info
        )
        return self.version
