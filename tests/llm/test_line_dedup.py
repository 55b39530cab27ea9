"""Tests for deduplicating lines, paragraphs and sentence windows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from marketlens.llm.line_dedup import remove_repeated_units
from marketlens.llm.queries import read_table, repeated_line_removal
from tests.helpers import collect_rows
from tests.llm.samples import collect_by_doc_id, generate_text

LINE = "one two three four five"


def tokenize_words(text):
    return tuple(re.findall(r"[^\W_]+", text.lower()))


def iter_unit_spans(text, sentence_words):
    for line in re.finditer(r"[^\n]*\n?", text):
        yield line.span()
        sentence_ends = [
            line.start() + match.end() for match in re.finditer(r"[.!?] ", line[0])
        ]
        boundaries = (
            [line.start(), *sentence_ends, line.end()] if sentence_words else []
        )
        for start, end in list(pairwise(boundaries)):
            if len(tokenize_words(text[start:end])) > 32:
                boundaries += [
                    start + match.end()
                    for match in re.finditer(r"[,;:] ", text[start:end])
                ]
        boundaries = sorted(set(boundaries))
        for n, start in enumerate(boundaries[:-1]):
            ends = (
                end
                for end in boundaries[n + 1 :]
                if len(tokenize_words(text[start:end])) >= sentence_words
            )
            if tokenize_words(text[start : boundaries[n + 1]]) and (
                end := next(ends, None)
            ):
                yield start, end - (text[end - 1] == "\n")


def extract_lines(text):
    lines = [
        (tokenize_words(line[0]), *line.span())
        for line in re.finditer(r"[^\n]*\n?", text)
    ]
    return [line for line in lines if line[0]]


def extract_line_windows(text):
    """Yield windows of 2-6 lines with at least five words in total and no adjacent long lines."""
    lines = extract_lines(text)
    for window_size in range(2, 7):
        for window in zip(*(lines[n:] for n in range(window_size))):
            words, starts, ends = zip(*window)
            word_counts = list(map(len, words))
            if sum(word_counts) >= 5 and all(
                min(pair) < 5 for pair in pairwise(word_counts)
            ):
                yield words, starts[0], ends[-1]


def brute_force_line_dedup(texts, sentence_words=8):
    first_seen = {}
    line_counts = Counter(
        words for text in texts for words, _, _ in extract_lines(text)
    )
    for doc_id, text in enumerate(texts):
        removed_offsets = set()
        boilerplate = [
            line
            for line in extract_lines(text)
            if len(line[0]) < 5 and line_counts[line[0]] >= 10
        ]
        for words, start, end in [*boilerplate, *extract_line_windows(text)]:
            if first_seen.setdefault(words, (doc_id, start)) != (doc_id, start):
                removed_offsets.update(range(start, end))
        for start, end in iter_unit_spans(text, sentence_words):
            words = tokenize_words(text[start:end])
            if len(words) >= 5 and first_seen.setdefault(words, (doc_id, start)) != (
                doc_id,
                start,
            ):
                removed_offsets.update(range(start, end))
        yield "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )


@pytest.mark.parametrize("sentence_words", [None, 8])
def test_random_lines_match_brute_force(corpus, sentence_words):
    rng = random.Random(5)
    line_pool = [generate_text(n, rng.randint(1, 25), "bb") for n in range(60)] + [
        "",
        " ",
        "***",
    ]
    texts = [
        "".join(
            rng.choice(line_pool) + rng.choice("\n\n ") for _ in range(rng.randrange(8))
        )
        for _ in range(120)
    ]
    deduped_df = remove_repeated_units(corpus(texts), sentence_words=sentence_words)
    assert collect_by_doc_id(deduped_df, "kept_text") == list(
        brute_force_line_dedup(texts, sentence_words)
    )


def test_matches_normalised_units_and_reports_original_offsets(corpus):
    texts = [
        f"{LINE}\nok",
        "é😀\n  ONE, two  three four five!\nok\nOne two three four five",
    ]
    deduped_df = remove_repeated_units(
        corpus([*texts, texts[1].replace("é", "ü").replace("ok", "no")])
    )
    assert collect_by_doc_id(deduped_df, "kept_text") == [
        texts[0],
        "é😀\n",
        "ü😀\nno\n",
    ]
    assert collect_by_doc_id(deduped_df, "removed_spans") == [
        [],
        [(3, 58)],
        [(3, 32), (35, 58)],
    ]


def test_removes_entire_duplicate_passage_of_short_lines(corpus):
    passage = "".join(f"menu item {n}\n" for n in range(20))
    texts = [
        passage,
        f"before\n{passage}after",
        passage.replace("\n", "\n\n"),
        "menu item 7",
    ]
    deduped_df = remove_repeated_units(corpus(texts))
    assert collect_by_doc_id(deduped_df, "kept_text") == [
        passage,
        "before\nafter",
        "\n",
        "menu item 7",
    ]


def test_removes_short_boilerplate_and_keeps_infrequent_repeats(corpus):
    with_footer = [f"page {n}\nAll rights reserved." for n in range(10)]
    infrequent = [f"question {n}\nYes." for n in range(9)] + [
        "red green blue",
        "up and down",
    ] * 2
    deduped_df = remove_repeated_units(
        corpus([*with_footer, *infrequent, "buy now\n" * 181])
    )
    without_footer = [f"page {n}\n" for n in range(1, 10)]
    assert collect_by_doc_id(deduped_df, "kept_text") == [
        with_footer[0],
        *without_footer,
        *infrequent,
        "buy now\n",
    ]


def test_duplicate_rows_do_not_count_toward_boilerplate_threshold(table):
    docs_df = table("doc_id long, text string", [(1, "Yes.")] * 12 + [(2, "Yes.")])
    assert (
        collect_by_doc_id(remove_repeated_units(docs_df), "kept_text") == ["Yes."] * 13
    )


def test_removes_duplicate_passage_inside_very_long_line(corpus):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 150_000)
    deduped_df = remove_repeated_units(
        corpus([passage, f"{long_text} {passage} The end."])
    )
    assert collect_by_doc_id(deduped_df, "kept_text") == [
        passage,
        f"{long_text} The end.",
    ]


def test_removes_duplicate_clauses_inside_long_sentence(corpus):
    passage = generate_text("passage", 60).replace(".", ",")
    texts = [f"First, {passage} and so on.", f"Second, {passage} and no more."]
    deduped_df = remove_repeated_units(corpus(texts))
    assert collect_by_doc_id(deduped_df, "kept_text") == [
        texts[0],
        "Second, and no more.",
    ]


def test_paragraph_matching_ignores_line_wrapping(corpus):
    texts = [
        "one two three\nfour five\n\nrest",
        f"start\n\n{LINE}\n \nend",
        f"{LINE}\nsix",
    ]
    deduped_df = remove_repeated_units(corpus(texts), unit="paragraph")
    assert collect_by_doc_id(deduped_df, "kept_text") == [
        texts[0],
        "start\n\nend",
        texts[2],
    ]


def test_keeps_lowest_rank_occurrence_and_breaks_ties_by_id(table):
    docs_df = table(
        "doc_id long, text string, day int",
        zip([1, 2, 4, 3], [LINE] * 4, [None, 9, 5, 5]),
    )
    assert collect_by_doc_id(
        remove_repeated_units(docs_df, rank="day"), "kept_text"
    ) == ["", "", LINE, ""]


def test_handles_edge_case_rows_and_column_name_collisions(table):
    schema = "doc_id long, text string, rank int, removed_spans int, id_order int"
    edge_cases = [(1, LINE), (1, LINE), (None, LINE), (2, None), (3, "")]
    deduped_df = remove_repeated_units(
        table(schema, [(*row, 7, 8, 9) for row in edge_cases])
    )
    assert collect_rows(deduped_df, "doc_id kept_text rank id_order") == [
        (*row, 7, 9) for row in [(1, LINE), (1, LINE), (2, None), (3, ""), (None, "")]
    ]
    assert remove_repeated_units(table(schema, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    texts = collect_by_doc_id(read_table(spark, sample_dir), "text")
    actual = sorted(repeated_line_removal(spark, sample_dir).collect())
    assert [row.text for row in actual] == list(brute_force_line_dedup(texts))
    assert [len(row.text) + row.n_removed for row in actual] == list(map(len, texts))
