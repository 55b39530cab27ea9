"""Test base quality metrics against a Python reference and filter results against labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from marketlens.llm.quality import js_distance, evaluate_quality, fit_profiles
from marketlens.llm.queries import quality_verdicts, read_table
from tests.helpers import collect_rows
from tests.llm.samples import collect_by_doc_id, generate_text

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)


def brute_force_quality_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = list(zip(*(words[n:] for n in range(5))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    counts = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return *counts, len(lines) - len(set(lines)), n_repeat_words, base_failed


@pytest.fixture(scope="module")
def profiles(table):
    labelled_rows = [
        (generate_text(n, 200, lang), lang) for lang in ("aa", "bb") for n in range(40)
    ]
    edge_case_rows = [
        (generate_text(0, 3000, "dd"), None),
        (None, "aa"),
        ("", "empty"),
        ("spam " * 99, "junk"),
    ]
    return fit_profiles(
        table("text string, lang string", labelled_rows + edge_case_rows)
    )


def test_base_metrics_match_brute_force(corpus, profiles):
    rng = random.Random(2)
    tokens = [
        "a",
        "A",
        "b",
        "#|",
        "é😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(300))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n \n",
        "a a a a a a",
        f"{generate_text(0, 150_000)} {generate_text(0, 8)}",
    ]
    expected = [
        (doc_id, *brute_force_quality_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_rows(evaluate_quality(corpus(texts), profiles), METRIC_COLUMNS)
        == expected
    )


def test_js_distance_matches_known_values():
    distances = js_distance(
        np.array([[2, 0], [0, 5], [3, 3], [0, 0]]), np.array([7, 0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5, 1])


def test_fit_profiles_ignores_empty_and_low_quality_texts(profiles):
    assert [profile.language for profile in profiles] == [None, "aa", "bb"]
    assert profiles[1].word_counts.sum() == 40 * 200


def test_histogram_filters_reject_low_quality_texts_and_exempt_short_texts(
    corpus, profiles
):
    text = generate_text("sample", 400)
    rare_words = [word for word in text.split() if len(word) > 6]
    valid_texts = [
        text,
        generate_text("sample", 400, "bb"),
        generate_text(1, 300, "dd"),
        " ".join(rare_words[:20]),
    ]
    low_quality_texts = [
        text.upper(),
        text.replace(" ", " | "),
        " ".join(f"the {word}" for word in rare_words),
    ]
    result_df = evaluate_quality(corpus(valid_texts + low_quality_texts), profiles)
    assert collect_by_doc_id(result_df, "kept") == [True] * 4 + [False] * 3
    assert collect_by_doc_id(result_df, "nearest_lang")[:3] == ["aa", "bb", None]
    assert not any(collect_by_doc_id(result_df, "base_failed"))


def test_falls_back_to_base_rules_without_profiles(table):
    schema = "doc_id long, text string, lang string, kept string, n int"
    assert fit_profiles(table(schema, [])) == []
    docs_df = table(
        schema, [(None, generate_text(0), None, "x", 1)] * 2 + [(1, None, "aa", "x", 2)]
    )
    assert collect_rows(
        evaluate_quality(docs_df, []), "doc_id kept word_distance n"
    ) == [
        (1, False, None, 2),
        *[(None, True, None, 1)] * 2,
    ]
    assert evaluate_quality(table(schema, []), []).collect() == []


def test_quality_query_agrees_with_held_out_labels(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    texts = collect_by_doc_id(read_table(spark, sample_dir), "text")
    assert collect_rows(result_df, METRIC_COLUMNS) == [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    labelled_df = result_df.where("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.1
