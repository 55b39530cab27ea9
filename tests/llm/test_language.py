"""Tests for language identification: Viterbi decoding, scripts, spans and held-out accuracy."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pytest

from marketlens.llm.arrays import lengths_to_offsets
from marketlens.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from marketlens.llm.queries import language_predictions, read_table
from tests.helpers import collect_rows
from tests.llm.samples import LANGUAGES, collect_by_doc_id, generate_text


@pytest.fixture(scope="module")
def model(table):
    labelled_rows = [
        (generate_text(n, 150, lang), lang)
        for lang in [*LANGUAGES, "aa"]
        for n in range(20)
    ]
    edge_cases = [
        ("山川日月水火 " * 9, "zh"),
        (None, "aa"),
        ("123", "digits"),
        (generate_text(0), None),
    ]
    return train_language_model(
        table("text string, lang string", labelled_rows + edge_cases)
    )


@pytest.mark.parametrize("penalty", [0, 7, 60, 10_000])
def test_viterbi_path_has_optimal_score(penalty):
    offsets = lengths_to_offsets([0, 1, 700, 0, 3, 128, 260, 0])
    scores = np.random.default_rng(penalty).integers(-9, 9, (3, offsets[-1]), np.int32)
    labels = viterbi_decode(scores, offsets, penalty)
    for start, end in pairwise(offsets):
        best_scores = np.zeros(3)
        for word_scores in scores.T[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        path = labels[start:end]
        num_switches = np.count_nonzero(np.diff(path))
        assert (
            scores[path, np.arange(start, end)].sum() - penalty * num_switches
            == best_scores.max()
        )


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ("aa", "bb", "cc", "dd", "zh")


def test_segments_multilingual_text_at_language_boundaries(corpus, model):
    segments = [
        generate_text("x", 30, "bb"),
        generate_text("y", 150_000, "aa"),
        generate_text("z", 30, "cc"),
    ]
    (row,) = identify_languages(corpus([" ".join(segments)]), model).collect()
    starts = lengths_to_offsets([len(segment) + 1 for segment in segments])
    assert row.lang_spans == list(zip(["bb", "aa", "cc"], starts, starts[1:] - 2))
    assert row.lang_pred == "aa" and 0.99 < row.score < 1


def test_single_foreign_word_switches_language_only_if_script_differs(corpus, model):
    docs_df = corpus(
        [
            f"{generate_text(1, 20)} {word} {generate_text(2, 20)}"
            for word in ("la", "на", "山")
        ]
    )
    actual = collect_by_doc_id(identify_languages(docs_df, model), "lang_spans")
    assert [[span.lang for span in spans] for spans in actual] == [
        ["aa"],
        ["aa", "dd", "aa"],
        ["aa", "zh", "aa"],
    ]
    assert (
        len(
            collect_by_doc_id(
                identify_languages(docs_df, model, switch_penalty=0), "lang_spans"
            )[0]
        )
        > 1
    )


def test_handles_texts_without_letters_or_in_unknown_scripts(corpus, model):
    texts = [None, "", "12 !?", "́", "αβγ δεζ", generate_text(3, 20, "bb") + "́"]
    actual = collect_rows(
        identify_languages(corpus(texts), model), "doc_id lang_pred score"
    )
    assert actual == [*((n, "und", 0) for n in range(4)), (4, "aa", 0), (5, "bb", 1)]


def test_handles_edge_case_rows_and_empty_model(table, model):
    schema = "doc_id long, text string, lang string, score string"
    docs_df = table(schema, [(None, generate_text(7, 9, "cc"), "aa", "x")] * 2)
    empty_df = table(schema, [])
    assert (
        collect_rows(identify_languages(docs_df, model), "lang lang_pred score")
        == [("aa", "cc", 1)] * 2
    )
    assert (
        collect_rows(
            identify_languages(docs_df, train_language_model(empty_df)), "lang_pred"
        )
        == [("und",)] * 2
    )
    assert identify_languages(empty_df, model).collect() == []


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_labels_do_not_leak_into_training(session, table, tmp_path):
    records = [
        (n, generate_text(n, 30), "leak" if is_held_out(n) else "aa") for n in range(40)
    ]
    table("doc_id long, text string, lang string", records).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_rows(
        language_predictions(session, str(tmp_path)), "doc_id held_out lang_pred"
    )
    assert actual == [(n, is_held_out(n), "aa") for n in range(40)]


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = language_predictions(spark, sample_dir).where("held_out")
    pairs = collect_rows(
        predictions_df.join(read_table(spark, sample_dir), "doc_id"), "lang lang_pred"
    )
    assert (
        len(pairs) > 200
        and np.mean([label == predicted for label, predicted in pairs]) > 0.97
    )
