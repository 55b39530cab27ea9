"""Convert logged conversations to training text using only built-in Spark functions.

A service that logs the full conversation on every request produces snapshots that are prefixes of
each other. Training on all of them would overweight the early turns, so duplicates and prefixes
are removed before rendering.

Both steps read ``conv_id``, ``turn``, ``role`` and ``text`` and ignore other columns. Duplicate
rows count once, and rows with a null ``conv_id`` are dropped. Turns are ordered by turn number,
nulls last, with ties broken by content hash. Null text is treated as empty and a null role as
``UNKNOWN_ROLE``. Texts are compared by exact match, and empty input produces empty output.

To limit skew, conversations are split into *parts* by ``turn div part_turns``, and no task needs
to hold more than one part of a conversation. A typical conversation fits in part 0, which also
holds turns with a null turn number, while a very long machine-generated log is distributed across
the cluster.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from marketlens.functions.columns import ColumnOrName, alias_all
from marketlens.operators.joins import anti_join, lookup

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 4096

_PART_KEY = ["conv_id", "part"]
_PREFIX_KEY = ["n_turns", "prefix_high", "prefix_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: ``opening + role + after_role + text + closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate conversations and apply the chat template, returning one row per ``part``.

    The output includes the columns of :func:`deduplicate_conversations`. ``text`` is the rendered
    part; concatenating the parts in order gives the full conversation. ``loss_spans`` holds code
    point offsets into ``text`` (end exclusive) that cover the text and closing of each turn whose
    role is in ``trained_roles``.
    """
    normalized_df = _normalize_turns(turns_df, part_turns)
    deduped_df = deduplicate_conversations(turns_df, part_turns)
    parts_df = lookup(
        normalized_df.select(*_PART_KEY).distinct(), deduped_df, ["conv_id"], "inner"
    )
    body = concat("text", lit(template.closing))
    rendered = concat(lit(template.opening), "role", lit(template.after_role), body)
    end = F.sum(length(rendered)).over(_running_part_window()).cast("int")
    rendered_df = (
        normalized_df.join(parts_df, _PART_KEY)
        .distinct()
        .withColumns({"text": rendered, "end": end, "start": end - length(body)})
    )

    ordered_texts = sort_array(collect_list(struct("end", "text")))["text"]
    loss_span = when(col("role").isin(*template.trained_roles), struct("start", "end"))
    return rendered_df.groupBy(*_PART_KEY, "n_turns", "n_copies").agg(
        array_join(ordered_texts, "").alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def deduplicate_conversations(
    turns_df: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Remove conversations that are duplicates or prefixes of another conversation.

    Returns ``conv_id``, ``n_turns`` and ``n_copies``. Among identical conversations, the lowest id
    is kept and ``n_copies`` counts them. Only hashes are shuffled, and a prefix shared by most
    conversations is reduced to one row before the join. ``part_turns`` does not affect the result.
    """
    digests_df = (
        _normalize_turns(turns_df, part_turns)
        .select(*_PART_KEY, "turn", "digest")
        .distinct()
    )
    numbered_df = _with_running_aggregates(
        digests_df, {"n_turns": lit(1)}, F.sum, operator.add
    )
    # A prefix hash is the XOR of its turn hashes. Each includes its position, so order matters.
    turn_hashes = {
        name: xxhash64(lit(name), "n_turns", "digest") for name in _PREFIX_KEY[1:]
    }
    prefixes_df = _with_running_aggregates(numbered_df, turn_hashes, bit_xor, _xor)

    previous_hashes = {
        name: _xor(col(name), turn_hash) for name, turn_hash in turn_hashes.items()
    }
    proper_prefixes_df = prefixes_df.select(
        (col("n_turns") - 1).alias("n_turns"), *alias_all(previous_hashes)
    )
    conversation_hashes = {
        name: bit_xor(turn_hash) for name, turn_hash in turn_hashes.items()
    }
    conversations_df = (
        numbered_df.groupBy("conv_id")
        .agg(count("*").alias("n_turns"), *alias_all(conversation_hashes))
        .groupBy(*_PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    return anti_join(conversations_df, proper_prefixes_df, _PREFIX_KEY).select(
        "conv_id", "n_turns", "n_copies"
    )


def _normalize_turns(turns_df: DataFrame, part_turns: int) -> DataFrame:
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    return turns_df.where(isnotnull("conv_id")).select(
        "conv_id",
        coalesce(expr(f"turn div {int(part_turns)}"), lit(0)).alias("part"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
    )


def _with_running_aggregates(
    turns_df: DataFrame,
    values: Mapping[str, Column],
    agg_func: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate of each value over the conversation, computed part by part."""
    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_parts = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_totals_df = (
        turns_df.groupBy(*_PART_KEY)
        .agg(*[agg_func(value).alias(name) for name, value in values.items()])
        .withColumns(
            {
                name: coalesce(agg_func(name).over(preceding_parts), lit(0))
                for name in values
            }
        )
    )
    part_aggs = {
        name: agg_func(value).over(_running_part_window())
        for name, value in values.items()
    }
    return turns_df.join(preceding_totals_df, _PART_KEY).withColumns(
        {name: combine(col(name), part_agg) for name, part_agg in part_aggs.items()}
    )


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _running_part_window() -> WindowSpec:
    window = Window.partitionBy(*_PART_KEY).orderBy(asc_nulls_last("turn"), "digest")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
