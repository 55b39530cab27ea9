"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
directory ``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage.

All stages but the last preserve their input columns, including extra ones. Documents are not
dropped for having a null id, source or length, and empty input produces empty output.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from marketlens.llm import mixing
from marketlens.llm.language import identify_languages, train_language_model
from marketlens.llm.line_dedup import remove_repeated_units
from marketlens.llm.near_dedup import drop_near_duplicates
from marketlens.llm.queries import read_table, standard_model_path, standard_quotas
from marketlens.llm.tasks import columns_except
from marketlens.llm.tokens import encode_texts, load_model
from marketlens.session import (
    build_session,
    discarding_intermediates,
    materialize,
    materialize_with_cleanup,
)

# Minimum fraction of a document's letters that must be in a single known language.
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without a dominant language and set ``lang`` to the predicted language.

    Null and empty texts are dropped. The model is trained on the corpus's own labels; if there are
    none, classification is skipped and every text that contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_pack_other_columns(docs), model)
    relabelled = col("others").withField("lang", col("lang_pred"))
    filtered = predictions.where(col("score") >= MIN_LANGUAGE_SHARE).withColumn(
        "others", relabelled
    )
    return _restore_input_columns(docs, filtered)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines, update ``n_chars`` and drop null or blank texts."""
    deduped = remove_repeated_units(_pack_other_columns(docs, "doc_id")).withColumn(
        "text", col("kept_text")
    )
    length = F.length("text").cast("long")
    with_length = deduped.withColumn(
        "others", col("others").withField("n_chars", length)
    )
    return _restore_input_columns(docs, with_length.where(col("text").rlike(r"\S")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its word quota."""
    candidates = mixing.with_sampling_columns(
        _pack_other_columns(docs, "doc_id", "source"), mixing.word_count()
    )
    quotas = standard_quotas(materialize(candidates.select("source", "size", "draw")))
    return _restore_input_columns(
        docs, mixing.repeat_rows(mixing.with_copy_counts(candidates, quotas))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, ``n_tokens`` and ``round_trip``."""
    return encode_texts(docs, load_model(standard_model_path())).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_lines),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_other_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Pack all columns except ``text`` into a struct so operator outputs cannot overwrite them."""
    return docs.select(
        "text",
        *required_columns,
        struct(*columns_except(docs, ["text"])).alias("others"),
    )


def _restore_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select("text", "others.*").select(*columns_except(docs, []))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with discarding_intermediates():
        run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
