"""Tests for conversation snapshot deduplication and formatting. All turns are synthetic."""

from __future__ import annotations

import random

import pytest

from marketlens.llm.chat import (
    ChatTemplate,
    format_conversations,
    deduplicate_conversations,
)
from marketlens.llm.queries import chat_transcripts
from tests.helpers import get_executed_plan, collect_rows
from tests.llm.samples import assert_matches_reference_sql

COLUMNS = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(opening="[", after_role="]", closing=";")


@pytest.fixture
def log(table):
    def build_turns_df(conversations):
        turns = [
            (conv_id, 10 * conv_id + n, ("user", "assistant")[n % 2], text)
            for conv_id, texts in enumerate(conversations)
            for n, text in enumerate(texts)
        ]
        return table(COLUMNS, random.Random(0).sample(turns, len(turns)))

    return build_turns_df


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_prefix_deduplication_matches_brute_force(log, part_turns):
    rng = random.Random(4)
    conversations = [
        "".join(rng.choices("ab", k=rng.randint(1, 8))) for _ in range(200)
    ]
    expected = {
        (conversations.index(conv), len(conv), conversations.count(conv))
        for conv in conversations
        if not any(other != conv and other.startswith(conv) for other in conversations)
    }
    assert collect_rows(
        deduplicate_conversations(log(conversations), part_turns)
    ) == sorted(expected)


def test_prefixes_match_whole_turns_and_spans_cover_assistant_responses(log):
    long_text = "x" * 2_000_000
    conversations = [
        ["hi"],
        ["hi", "é😀"],
        ["hi", "é😀", "more", "ok"],
        ["hi", "é"],
        [long_text],
        [long_text + "y"],
    ]
    assert collect_rows(format_conversations(log(conversations), BRACKET_TEMPLATE)) == [
        (
            2,
            0,
            4,
            1,
            "[user]hi;[assistant]é😀;[user]more;[assistant]ok;",
            [(20, 23), (45, 48)],
        ),
        (3, 0, 2, 1, "[user]hi;[assistant]é;", [(20, 22)]),
        (4, 0, 1, 1, f"[user]{long_text};", []),
        (5, 0, 1, 1, f"[user]{long_text}y;", []),
    ]


def test_splits_long_conversation_into_parts_without_truncation(log):
    parts_df = format_conversations(
        log(["abcde", "abc"]), BRACKET_TEMPLATE, part_turns=2
    )
    assert collect_rows(parts_df) == [
        (0, 0, 5, 1, "[user]a;[assistant]b;", [(19, 21)]),
        (0, 1, 5, 1, "[user]c;[assistant]d;", [(19, 21)]),
        (0, 2, 5, 1, "[user]e;", []),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(table):
    turns = [
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", "z"),
    ]
    turns += [(2, 0, "system", "a"), (3, 0, "user", "p"), (3, 0, "user", "q")]
    turns += [(4, 5, "user", "q"), (4, 5, "user", "p")]
    turns_df = table(
        f"{COLUMNS}, digest int, n_turns int", [(*t, n, n) for n, t in enumerate(turns)]
    )
    actual = collect_rows(
        format_conversations(turns_df, BRACKET_TEMPLATE), "conv_id n_copies text"
    )
    assert actual[:2] == [(1, 1, "[user]a;[unknown];"), (2, 1, "[system]a;")]
    assert actual[2:] in ([(3, 2, "[user]p;[user]q;")], [(3, 2, "[user]q;[user]p;")])
    assert format_conversations(table(COLUMNS, [])).collect() == []


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir):
    transcripts_df = chat_transcripts(spark, sample_dir)
    assert_matches_reference_sql(
        transcripts_df, "chat_transcripts", sample_dir, "conversations"
    )
    plan = get_executed_plan(transcripts_df)
    assert "LeftAnti" in plan
    assert not [keyword for keyword in ("Python", "Arrow", "Pandas") if keyword in plan]
