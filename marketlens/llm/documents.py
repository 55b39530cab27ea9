"""Document keys and helpers for joining per-document results back to the input rows.

``doc_id`` may be null or duplicated, so documents are keyed by id and text hash. Operators treat
rows with the same key as one document and give them the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from marketlens.llm.tasks import (
    ColumnBatch,
    add_columns,
    as_bytes,
    as_strings,
    chunk_slices,
)
from marketlens.operators.joins import lookup

# Sorting by this key orders documents by id, nulls last.
DOC_KEY = ["id_order", "text_hash"]
DOC_KEY_SCHEMA = "id_order long, text_hash long"

SPANS_TYPE = "array<struct<start: int, end: int>>"

_NULL_ID_ORDER = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the column expressions for ``DOC_KEY``, which are never null."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_ORDER)).alias("id_order"),
        xxhash64(isnull("doc_id"), isnull("text"), "text").alias("text_hash"),
    ]


def join_on_doc_key(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must be unique on ``DOC_KEY``, to the documents."""
    result_cols = results_df.drop(*DOC_KEY).columns
    keyed_df = docs_df.drop(*result_cols).select(
        *key_columns(), struct("*").alias("document")
    )
    return lookup(keyed_df, results_df, DOC_KEY).select("document.*", *result_cols)


def remove_spans(
    docs_df: DataFrame, spans_df: DataFrame, output_col: str, data_type: str
) -> DataFrame:
    """Remove possibly overlapping spans (``DOC_KEY``, ``start``, ``end``) from the texts.

    Adds ``removed_spans`` with the merged spans and ``output_col`` with the remaining text. Offsets
    are in code points when ``data_type`` is "string" and in bytes when it is "binary". Null text
    stays null.
    """
    read_texts = as_bytes if data_type == "binary" else as_strings

    def process_batch(batch: pa.StructArray) -> Iterator[ColumnBatch]:
        texts, span_lists = batch.flatten()
        for chunk in chunk_slices(texts):
            merged_spans = [
                _merge_spans(spans or []) for spans in span_lists[chunk].to_pylist()
            ]
            stripped_texts = [
                _strip_spans(*pair)
                for pair in zip(read_texts(texts[chunk]), merged_spans)
            ]
            yield {"removed_spans": merged_spans, output_col: stripped_texts}

    doc_spans_df = spans_df.groupBy(*DOC_KEY).agg(
        collect_set(array("start", "end")).alias("removed_spans")
    )
    original_text = col("text").cast(data_type)
    # Texts with no spans to remove stay in the JVM and are not serialized to Python.
    udf_input = struct(when(isnotnull("removed_spans"), original_text), "removed_spans")
    output_schema = f"removed_spans {SPANS_TYPE}, {output_col} {data_type}"
    output_text = when(size("removed_spans") > 0, col(output_col)).otherwise(
        original_text
    )
    return add_columns(
        join_on_doc_key(docs_df, doc_spans_df), udf_input, process_batch, output_schema
    ).withColumn(output_col, output_text)


def _merge_spans(spans: Iterable[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _strip_spans(text: str | bytes, spans: list[tuple[int, int]]) -> str | bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return text[:0].join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
