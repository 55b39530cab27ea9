"""Helpers for running NumPy code on executors, over text chunks that fit in task memory."""

from __future__ import annotations

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.llm.arrays import run_start_mask
from marketlens.session import new_scratch_path
from marketlens.sources.files import resolve_hadoop_path

ColumnBatch = Mapping[str, Any]

# Intermediate arrays use about 50 bytes per byte of text, so batches are split to this size.
CHUNK_BYTES = 1 << 19

# Spark's default limit suits short rows. With documents, each task would hold several off-heap
# copies of a 64 MB batch, in the JVM and in Python, and neither releases that memory.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes that cover a column without splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        run_start_mask((lengths.cumsum() - lengths) // chunk_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a column to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert a column to strings, treating null as empty and invalid UTF-8 as U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def texts_by_label(
    batch: pa.RecordBatch, label_col: str
) -> Iterator[tuple[Any, list[str]]]:
    """Yield ``(label, texts)`` pairs, grouping each chunk of ``text`` by ``label_col``."""
    for chunk in chunk_slices(batch["text"]):
        groups = defaultdict(list)
        for label, text in zip(
            batch[label_col][chunk].to_pylist(), as_strings(batch["text"][chunk])
        ):
            groups[label].append(text)
        yield from groups.items()


def add_text_columns(
    docs: DataFrame,
    func: Callable[[list[str]], ColumnBatch],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``func`` to lists of texts, with null as empty."""

    def apply_to_chunks(texts: pa.Array) -> Iterator[ColumnBatch]:
        return (
            func(as_strings(texts[chunk])) for chunk in chunk_slices(texts, chunk_bytes)
        )

    return add_columns(docs, col("text").cast("string"), apply_to_chunks, schema_ddl)


def add_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterable[ColumnBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Add the ``schema_ddl`` columns that ``func`` yields, in chunks, per batch of ``input_col``.

    Only ``input_col`` is serialized to Python. Existing columns with the same names are replaced.
    """
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def evaluate(values: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(columns), schema=arrow_schema)
            for columns in func(values)
        ]
        return pa.concat_batches(batches).to_struct_array()

    result = arrow_udf(evaluate, schema)(input_col)
    # Wrap the UDF in a generator so it runs once, however many downstream filters use its fields.
    return df.select(*columns_except(df, schema.names), inline(array(result)))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the resulting rows."""
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(dict(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(evaluate, schema)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns of ``df`` except ``names``, escaping dots and backticks."""
    return [
        col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating beyond ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"there are more than {max_rows} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python task."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def prepare_session(spark: SparkSession) -> None:
    """Ship the library for Python tasks, and set ``ARROW_BATCH_BYTES_CONF`` if it is unset."""
    _ship_library(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it need not be installed there.

    Skipped if the library was imported from an archive, as ``--py-files`` has already shipped it.
    """
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    fs, zip_path = resolve_hadoop_path(
        spark, new_scratch_path(spark, "library") + ".zip"
    )
    stream = fs.create(zip_path, False)
    fs.deleteOnExit(zip_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(zip_path).toString())
    _shipped_contexts.add(spark.sparkContext)
