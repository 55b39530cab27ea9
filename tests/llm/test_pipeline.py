"""End-to-end tests of the corpus pipeline on synthetic documents and edge-case tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from marketlens.llm.tokens import decode_tokens
from marketlens.session import materialize
from tests.helpers import collect_rows
from tests.llm.samples import DOCUMENT_COLUMNS, replace_random_words, generate_text

CLEAN_DOCS = {n: generate_text(n, 200, ("aa", "bb", "cc")[n % 3]) for n in range(90)}
EDGE_CASE_DOCS = {
    100: None,
    101: "",
    102: "1234 5678",
    103: " ".join(
        generate_text("mixed", 60, language) for language in ("aa", "bb", "cc")
    ),
    104: CLEAN_DOCS[0],
    105: replace_random_words(CLEAN_DOCS[3], 1, 0),
    106: f"{generate_text('own', 200)}\n{CLEAN_DOCS[6]}",
    107: f"{CLEAN_DOCS[9]}\n{CLEAN_DOCS[12]}",
    108: generate_text("long", 30_000),
    None: generate_text("nameless", 200, "bb"),
}
CONFLICTING_COLUMNS = (
    "score",
    "others",
    "size",
    "copies",
    "kept_text",
    "document",
    "a.b",
)


@pytest.fixture(scope="module")
def outputs(session, table):
    records = [
        (n, t, ("aa", "bb", "cc")[n % 3], f"s{n % 2}", len(t))
        for n, t in CLEAN_DOCS.items()
    ]
    records += [
        (n, text, None, None, None) for n, text in EDGE_CASE_DOCS.items()
    ] + records[:2]
    docs_df = table(DOCUMENT_COLUMNS, records).select(
        "*", *[lit(7).alias(c) for c in CONFLICTING_COLUMNS]
    )
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = materialize(stage(session, docs_df, ""))
    return stage_outputs


def count_doc_texts(docs_df):
    return Counter(collect_rows(docs_df, "doc_id text"))


def expected_texts_without(*excluded_ids):
    return Counter(
        (n, text)
        for n, text in (CLEAN_DOCS | EDGE_CASE_DOCS).items()
        if n not in excluded_ids
    )


def test_stages_preserve_input_columns(outputs):
    *document_dfs, tokenized_df = outputs.values()
    assert all(df.dtypes == outputs["input"].dtypes for df in document_dfs)
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS)
        for row in tokenized_df.collect()
    } == {(7,) * 7}


def test_drops_texts_without_dominant_language_and_labels_the_rest(outputs):
    labelled_df = outputs["language_id"]
    assert set(count_doc_texts(labelled_df)) == set(
        expected_texts_without(100, 101, 102, 103)
    )
    assert collect_rows(labelled_df.where("doc_id IS NULL"), "lang") == [("bb",)]


def test_removes_exact_and_near_duplicates(outputs):
    assert count_doc_texts(outputs["near_dedup"]) == expected_texts_without(
        *range(100, 106)
    )


def test_removes_duplicate_lines_and_leaves_clean_texts_unchanged(outputs):
    deduped_df = outputs["substring_dedup"]
    assert count_doc_texts(deduped_df) == expected_texts_without(
        *range(100, 108)
    ) + Counter([(106, f"{generate_text('own', 200)}\n")])
    assert deduped_df.where("NOT n_chars <=> length(text)").isEmpty()


def test_source_mixing_meets_per_source_targets(outputs):
    word_counts = Counter()
    for source, text in collect_rows(outputs["source_mixing"], "source text"):
        word_counts[source] += len(text.split())
    # The budget is 1.5 x 48,400 words. s0 is capped at 18,000; s1 gets a third of the rest, same cap.
    assert (word_counts["s0"], word_counts["s1"]) == (18_000, 18_000)
    assert abs(word_counts[None] - 36_600) <= 15_000


def test_decoded_tokens_match_source_mixing_output(outputs, piece_model):
    decoded_df = decode_tokens(outputs["sentencepiece"], piece_model)
    assert Counter(collect_rows(decoded_df, "doc_id decoded_text")) == count_doc_texts(
        outputs["source_mixing"]
    )


@pytest.mark.parametrize(
    "records", [[], [(None,) * 5], [(None, "No label.", None, None, None)]]
)
def test_handles_empty_and_mostly_null_tables(session, table, tmp_path, records):
    table(DOCUMENT_COLUMNS, records).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(session, str(tmp_path))
    assert result_df.distinct().count() == sum(
        text is not None for _, text, *_ in records
    )
