"""Queries that run each operator on the full tables in a data directory with production settings."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from marketlens.functions.columns import is_true
from marketlens.llm import mixing
from marketlens.llm.chat import format_conversations
from marketlens.llm.language import identify_languages, train_language_model
from marketlens.llm.licenses import scan_licenses
from marketlens.llm.line_dedup import remove_repeated_units
from marketlens.llm.near_dedup import cluster_near_duplicates
from marketlens.llm.quality import evaluate_quality, fit_profiles
from marketlens.llm.search import is_finite_vector, top_inner_products
from marketlens.llm.suffix_dedup import remove_repeated_bytes
from marketlens.llm.tokens import encode_texts, load_model
from marketlens.session import materialize

# Standard data mix: weights are assigned to sources round-robin, the total budget is MIX_SIZE
# times the corpus word count, and each source is capped at MAX_EPOCHS epochs.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE = 1.5
MAX_EPOCHS = 2

MODEL_FILE = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_quotas(sampling_df: DataFrame) -> dict[mixing.Source, mixing.Quota]:
    """Compute the standard mix's quotas, assigning weights to sources in code point order."""
    sizes = mixing.collect_source_sizes(sampling_df)
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    targets = mixing.allocate_budget(
        sizes, weights, MIX_SIZE * sum(sizes.values()), MAX_EPOCHS
    )
    return mixing.compute_quotas(sampling_df, sizes, targets)


def standard_model_path() -> str:
    """Return the default model's path, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"name a model, or set TOKENIZER_DIR to a folder with {MODEL_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using profiles fit on the corpus."""
    docs = read_table(spark, data_dir)
    return evaluate_quality(docs.select("doc_id", "text"), fit_profiles(docs)).drop(
        "text"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that another one extends."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarize the result for each document."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    kept_bytes = coalesce("kept_bytes", lit(b""))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length(kept_bytes)).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2(kept_bytes, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    sampling_df = mixing.with_sampling_columns(
        read_table(spark, data_dir), mixing.word_count()
    )
    sampling_df = materialize(sampling_df.select("doc_id", "source", "size", "draw"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.with_copy_counts(sampling_df, standard_quotas(sampling_df)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for ids divisible by ``query_stride``.

    Embeddings are quantized in steps of 1/256.
    """
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .where(is_finite_vector(col("embedding")))
        .select("vec_id", quantized.alias("embedding"))
    )
    queries = vectors.where(col("vec_id") % query_stride == 0)
    return top_inner_products(queries, vectors, k, skip_own_id=True)


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return encode_texts(docs, load_model(model_path or standard_model_path())).drop(
        "text"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and sentence sequences in the documents, keeping the first occurrence."""
    deduped = remove_repeated_units(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return deduped.select(
        "doc_id",
        col("kept_text").alias("text"),
        n_removed.cast("long").alias("n_removed"),
        "removed_spans",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split of the documents."""
    docs = read_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    inference_df = docs.select("doc_id", is_true(held_out).alias("held_out"), "text")
    return identify_languages(
        inference_df, train_language_model(docs.where(~held_out))
    ).drop("text")


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir))
