"""Load source tables and validate them against their declared schemas."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketlens.functions.periods import month_column
from marketlens.sources import files
from marketlens.sources.schemas import TABLE_COLUMNS, table_schema
from marketlens.sources.stored_table import UNPARTITIONED
from marketlens.sources.versions import VersionedFolder


class SourceError(Exception):
    """Raised when a source table or one of its required columns is missing."""


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a source table, conformed to its declared schema.

    Reads ``<data_dir>/<name>.parquet`` (a file or a folder), falling back to a month-partitioned
    copy in ``<data_dir>/<name>``. If ``data_dir`` is a comma-separated list, the first folder
    that contains the table is used.
    """
    resolved = _resolve_table(spark, data_dir, name)
    if not resolved:
        raise SourceError(
            f"table {name} is missing: there is no {name}.parquet in {data_dir}"
        )
    path, modified = resolved
    stored_schema = _read_cached_schema(spark, path, modified)
    declared_schema = table_schema(name)
    df = spark.read.schema(stored_schema).parquet(path)
    return (
        df
        if stored_schema == declared_schema
        else conform_to_schema(df, declared_schema, name)
    )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the columns of ``schema``. Values that cannot be cast become null.

    Month partition columns are retained to allow partition pruning.
    """
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise SourceError(
            f"table {table_name} is missing columns: {', '.join(missing_columns)}"
        )
    month_columns = [
        name for name in map(month_column, schema.names) if name in df.columns
    ]
    return df.select(
        *[col(f.name).try_cast(f.dataType).alias(f.name) for f in schema],
        *month_columns,
    )


class Tables:
    """Source tables in ``data_dir``, exposed as attributes such as ``tables.amazon_returns``.

    Tables are loaded lazily. DataFrames passed as keyword arguments override the stored tables.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._frames = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_COLUMNS:
            raise AttributeError(f"there is no source table called {name}")
        return self[name]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.data_dir, **{**self._frames, **overrides})

    def register_views(self) -> None:
        """Register each available table as a temporary view of the same name for ``spark.sql``."""
        for name in TABLE_COLUMNS:
            if name in self._frames or _resolve_table(self.spark, self.data_dir, name):
                self[name].createOrReplaceTempView(name)


def _resolve_table(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, int] | None:
    """Return a table's path and its modification time or version number, or None if not found."""
    for folder in str(data_dir).split(","):
        path = f"{folder}/{name}.parquet"
        if (modified := files.get_modification_time(spark, path)) is not None:
            return path, modified
        versioned_folder = VersionedFolder(spark, f"{folder}/{name}")
        if UNPARTITIONED in (live_version := versioned_folder.live()).info:
            return (
                versioned_folder.path(live_version.info[UNPARTITIONED]),
                live_version.number,
            )
    return None


@lru_cache(maxsize=256)
def _read_cached_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    """Read the schema, cached until the table changes because a footer read runs a Spark job."""
    return spark.read.parquet(path).schema
