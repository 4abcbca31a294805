"""Deduplicate conversation snapshots and apply a chat template, using only built-in DataFrame functions.

A service that logs the full history with every request stores each conversation many times, one turn longer
each time. A rolling hash over the turns identifies every prefix of every conversation, and an anti-join on that hash
drops conversations that are a prefix of another. Only digests are shuffled until the remaining ones are rendered.

Conversations are split into parts of ``part_turns`` turn numbers, so no task has to hold all turns of a very long one.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from reviewtone.llm.workspace import write_persistent_table, workspace

PART_TURNS = 4096
# The 128-bit rolling hash is stored as two 64-bit columns.
_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the role whose turns contribute to the training loss. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render the conversations in ``turns_df(conv_id, turn, role, text)`` that are not a prefix of another.

    Returns ``conv_id``, ``part``, ``n_turns``, ``copies`` (the number of ids with this exact conversation; the
    smallest id is kept), ``text`` and ``trained_spans``, the ``start`` and ``end`` code point offsets of each turn of
    the trained role, including its end marker. ``part`` is the turn number divided by ``part_turns``. Most
    conversations fit in one row; concatenate the parts to reconstruct a longer one.

    Turn numbers affect ordering but are not compared between conversations. A null turn number defaults to 0, ties
    are broken by digest, and duplicate rows count once. A null role defaults to ``unknown`` and a null text to the
    empty string. Texts are never truncated or escaped. Rows with a null ``conv_id`` are dropped. Empty input
    produces empty output.
    """
    retained_df = _normalize_turns(turns_df, part_turns).join(
        drop_prefix_conversations(turns_df, part_turns), ["conv_id", "part"]
    )
    parts_df = retained_df.groupBy("conv_id", "part", "copies").agg(
        sort_array(collect_set(struct("turn", "digest", "role", "text"))).alias("turns")
    )
    return parts_df.select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "copies",
        array_join(
            transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _compute_loss_spans(col("turns"), template).alias("trained_spans"),
    )


def drop_prefix_conversations(
    turns_df: DataFrame, part_turns: int = PART_TURNS
) -> DataFrame:
    """Drop duplicate and prefix conversations, returning ``conv_id``, ``copies`` and each ``part`` of the rest."""
    digests_df = (
        _normalize_turns(turns_df, part_turns)
        .select("conv_id", "part", "turn", "digest")
        .distinct()
    )
    with workspace(turns_df.sparkSession, "chat-prefixes") as scratch:
        indexed_df = _aggregate_preceding_turns(
            scratch.table(digests_df).withColumn("place", lit(1)),
            ["place"],
            F.sum,
            operator.add,
        )
        turn_hashes_df = scratch.table(
            indexed_df.withColumns(
                {half: xxhash64(lit(half), "place", "digest") for half in _HALVES}
            )
        )
        # The hash before each turn identifies a proper prefix; the final hash identifies the full conversation.
        prefix_hashes_df = _aggregate_preceding_turns(
            turn_hashes_df, list(_HALVES), bit_xor, lambda a, b: a.bitwiseXOR(b)
        )
        conv_hashes_df = turn_hashes_df.groupBy("conv_id").agg(
            count("*").alias("place"), *(bit_xor(h).alias(h) for h in _HALVES)
        )
        join_keys = ["place", *_HALVES]
        deduped_df = conv_hashes_df.groupBy(*join_keys).agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("copies")
        )
        maximal_df = deduped_df.join(
            prefix_hashes_df.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        parts_df = turn_hashes_df.select("conv_id", "part").distinct()
        return write_persistent_table(
            maximal_df.select("conv_id", "copies").join(parts_df, "conv_id"),
            "maximal-chats",
        )


def _normalize_turns(turns_df: DataFrame, part_turns: int) -> DataFrame:
    normalized_df = turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(0)).alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    digest = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    return normalized_df.withColumns(
        {"part": expr(f"turn div {part_turns:d}"), "digest": digest}
    )


def _aggregate_preceding_turns(
    turns_df: DataFrame,
    columns: list[str],
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``columns`` with ``agg_func`` over the conversation's preceding turns: across parts, then within each."""

    def aggregate_preceding(column: str, window: WindowSpec) -> Column:
        return coalesce(
            agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    part_window = Window.partitionBy("conv_id").orderBy("part")
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "digest")
    carry = struct(
        *(aggregate_preceding(column, part_window).alias(column) for column in columns)
    )
    carry_df = (
        turns_df.groupBy("conv_id", "part")
        .agg(*(agg_func(column).alias(column) for column in columns))
        .select("conv_id", "part", carry.alias("carry"))
    )
    running_aggs = {
        column: combine(col("carry")[column], aggregate_preceding(column, turn_window))
        for column in columns
    }
    return (
        turns_df.join(carry_df, ["conv_id", "part"])
        .withColumns(running_aggs)
        .drop("carry")
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.end_of_turn + template.after_turn)
    return concat(
        lit(template.before_role),
        turn["role"],
        lit(template.after_role),
        turn["text"],
        suffix,
    )


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def merge_turn(acc: Column, turn: Column) -> Column:
        start = (
            acc["written"]
            + length(turn["role"])
            + len(template.before_role + template.after_role)
        )
        end = start + length(turn["text"]) + len(template.end_of_turn)
        spans_with_turn = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, spans_with_turn).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.after_turn)).alias("written"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial_value = struct(
        lit(0).cast("bigint").alias("written"), empty_spans.alias("spans")
    )
    return aggregate(turns, initial_value, merge_turn, lambda acc: acc["spans"])
