"""Convert conversations into training examples, one per assistant turn.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Roles and texts are
escaped by inserting a backslash between every ``<`` and ``|``, so user input cannot be mistaken for a special token.
All other text is unchanged.
"""

import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.llm.columns import null_to_empty, prefix_scan

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Placeholder for a newline inside a role, where a literal newline would terminate the role.
_ROLE_BREAK = "<|break|>"


def escape(text: Column) -> Column:
    """Insert a backslash between each ``<`` and ``|`` that are adjacent or separated only by backslashes."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _render_turn(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_ROLE_BREAK))
    return F.concat(
        F.lit(TURN_START), role, F.lit("\n"), escape(turn["text"]), F.lit(TURN_END)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.replace(
            F.substr(header, F.lit(len(TURN_START) + 1)),
            F.lit(_ROLE_BREAK),
            F.lit("\n"),
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def _format_conversations(turns: DataFrame, trained_role: str) -> DataFrame:
    """Return one row per conversation with its formatted text (``whole``) and turn count (``size``).

    ``places`` holds each turn's ``number``, ``end`` offset and ``reply`` length, which is null for other roles.
    """
    fields = [
        F.isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ]
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")
    )
    rendered = conversations.withColumn("rendered", F.transform("turns", _render_turn))
    end_offsets = prefix_scan(
        F.transform("rendered", lambda turn: F.length(turn)), operator.add
    )
    reply_lengths = F.transform(
        "turns",
        lambda turn: F.when(
            turn["role"] == trained_role, F.length(escape(turn["text"]))
        ),
    )
    turn_numbers = F.sequence(F.lit(1), F.size("turns"))
    return rendered.select(
        "conv_id",
        F.array_join("rendered", "").alias("whole"),
        F.size("turns").alias("size"),
        F.arrays_zip(
            turn_numbers.alias("number"),
            end_offsets.alias("end"),
            reply_lengths.alias("reply"),
        ).alias("places"),
    )


def _split_into_chunks(conversations: DataFrame, turns_per_task: int) -> DataFrame:
    """Split each long conversation into one row per chunk of turns, with the text up to the end of that chunk."""
    is_long = F.col("size") > turns_per_task
    chunk_starts = F.explode(F.sequence(F.lit(1), F.col("size"), F.lit(turns_per_task)))
    chunks = (
        conversations.where(is_long)
        .withColumn("first", chunk_starts)
        .withColumn("places", F.slice("places", F.col("first"), turns_per_task))
        .withColumn("whole", F.left("whole", F.array_max("places.end")))
    )
    return conversations.where(~is_long).union(
        chunks.repartition("conv_id", "first").drop("first")
    )


def expand_prefix_targets(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_tail: bool = False,
    turns_per_task: int = 512,
) -> DataFrame:
    """Build one example per ``trained_role`` turn, containing that turn and all earlier turns of its conversation.

    Returns ``conv_id``, the example's ``n_turns``, its formatted ``text``, and ``loss_start`` and ``loss_end``: the
    zero-based code point offsets of the last reply, the only span trained on. With ``keep_tail``, a conversation that
    ends in another role gets an extra example with the full text and an empty loss span, so that no turn is dropped.

    The turns are shuffled once and each conversation is formatted once; its examples are prefixes of that text.
    Output size is quadratic in conversation length, so conversations with more than ``turns_per_task`` turns are
    split across tasks. A conversation must still fit in one row, as must its last example. Nothing is truncated.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text is treated as
    empty, duplicate rows become duplicate turns, and rows with a null ``conv_id`` are dropped. Empty input returns no
    examples. Other columns are ignored.
    """
    turns = turns.where("conv_id is not null")
    conversations = _format_conversations(turns, trained_role)
    if (
        not turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > turns_per_task)
        .isEmpty()
    ):
        conversations = _split_into_chunks(conversations, turns_per_task)
    is_tail = F.lit(keep_tail) & (F.col("number") == F.col("size"))
    loss_end = F.col("end").cast("long") - len(TURN_END)
    # Use an outer generator so the optimizer does not recompute `places` just to check that it is non-empty.
    prefixes = conversations.select("*", F.inline_outer("places"))
    return prefixes.where(F.isnotnull("reply") | is_tail).select(
        "conv_id",
        F.col("number").cast("long").alias("n_turns"),
        F.left("whole", "end").alias("text"),
        (loss_end - F.coalesce("reply", F.lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its examples and summarize what a trainer would see.

    ``n_turns`` and ``turns_sha256`` describe the turns parsed from the longest example, each serialized as a
    newline-terminated role and text. ``loss_chars`` and ``loss_sha256`` describe all loss spans, unescaped and
    concatenated in order. ``formatted_chars`` is the total length of the conversation's examples.

    Expects the output of ``expand_prefix_targets``, which has no null text. Long texts are read in full. Null IDs are
    grouped as one conversation, and duplicate examples are counted each time. Empty input returns no rows. Other
    columns are ignored.
    """
    loss_text = unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )
    replies = F.sort_array(
        F.collect_list(F.struct("n_turns", loss_text.alias("reply")))
    )["reply"]
    conversations = examples.groupBy("conv_id").agg(
        parse_turns(F.max_by("text", "n_turns")).alias("turns"),
        F.array_join(replies, "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
