"""Prefix-target expansion: one training example per assistant turn of a conversation.

Each example contains all earlier turns followed by one reply, and only that reply is trainable. A
turn is formatted as ``<|role|>user<|text|>Hello</s>``. Control strings in a role or text are
escaped with a backslash after their first character, so content cannot inject turn boundaries.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewarden.llm.columns import null_to_empty
from stagewarden.session import get_shuffle_partitions

ROLE_MARK = "<|role|>"
TEXT_MARK = "<|text|>"
END_MARK = "</s>"

# The template's delimiters, plus strings that common chat tokenizers treat as control tokens.
CONTROL_STRINGS = (
    ROLE_MARK,
    TEXT_MARK,
    END_MARK,
    "<s>",
    "<|endoftext|>",
    "[INST]",
    "[/INST]",
)


def _control_string_pattern(pattern: str) -> str:
    """Build a regex for ``pattern`` after a control string's first character, escaped or not."""
    return "|".join(
        rf"(?<={re.escape(control[0])}){pattern}(?=\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )


def _rewrite_control_strings(text: Column, pattern: str, replacement: str) -> Column:
    first_chars = "".join(sorted({control[0] for control in CONTROL_STRINGS}))
    rewritten = F.regexp_replace(text, _control_string_pattern(pattern), replacement)
    return F.when(text.rlike(f"[{re.escape(first_chars)}]"), rewritten).otherwise(text)


def escape(text: Column) -> Column:
    """Escape control strings with a backslash. Already escaped ones get an additional backslash."""
    return _rewrite_control_strings(text, "", r"\\")


def unescape(text: Column) -> Column:
    """Unescape control strings. This is the exact inverse of :func:`escape`."""
    return _rewrite_control_strings(text, r"\\", "")


def expand_conversations(
    turns: DataFrame, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Expand conversations into one training example per reply.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns ``conv_id``, ``n_turns``, ``text``, ``loss_start``, ``loss_end`` and ``last``. The loss
    mask covers the zero-based code point range ``[loss_start, loss_end)``. ``last`` flags examples
    that contain the whole conversation. With ``keep_unanswered``, a conversation that does not end
    in a reply gets an extra example with an empty loss mask, so no turn is dropped.

    A null role or text is treated as empty. Turns are ordered by number (nulls last), role and
    text, and duplicates are kept. Rows with a null ``conv_id`` form one conversation. Empty input
    gives empty output. Nothing is truncated, so a conversation must fit in one row, as its last
    example does. Each turn is shuffled once, and examples are sliced from the transcript one by one.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    turn_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = F.concat(F.lit(ROLE_MARK), escape(F.col("role")), F.lit(TEXT_MARK))
    rendered = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        # Expansion multiplies the data volume, so Spark must not size partitions by input size.
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id")
        .withColumn("n_turns", F.count("*").over(turn_window))
        .withColumn("body", escape(F.col("text")))
        .withColumn("segment", F.concat(header, "body", F.lit(END_MARK)))
        .withColumn("end", F.sum(F.length("segment")).over(turn_window).cast("int"))
    )
    reply_length = F.when(F.col("role") == trained_role, F.length("body")).alias(
        "reply_length"
    )
    segments = F.sort_array(F.collect_list(F.struct("n_turns", "segment")))
    transcripts = rendered.groupBy("conv_id").agg(
        F.array_join(segments["segment"], "").alias("transcript"),
        F.collect_list(F.struct("n_turns", "end", reply_length)).alias("cuts"),
        F.count("*").alias("all_turns"),
    )
    is_last_turn = F.col("n_turns") == F.col("all_turns")
    loss_end = F.col("end") - len(END_MARK)
    return (
        transcripts.select("conv_id", "transcript", "all_turns", F.inline("cuts"))
        .where(F.isnotnull("reply_length") | (is_last_turn & F.lit(keep_unanswered)))
        .select(
            "conv_id",
            "n_turns",
            F.left("transcript", F.col("end")).alias("text"),
            (loss_end - F.zeroifnull("reply_length")).alias("loss_start"),
            loss_end.alias("loss_end"),
            is_last_turn.alias("last"),
        )
    )


def extract_trained_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substring(text, loss_start + 1, loss_end - loss_start))


def parse_turns(text: Column) -> Column:
    """Parse formatted text into its original turns, an array of ``role`` and ``text`` structs."""

    def parse_segment(segment: Column) -> Column:
        role = F.substr(
            F.substring_index(segment, TEXT_MARK, 1), F.lit(len(ROLE_MARK) + 1)
        )
        body = F.substring_index(segment, TEXT_MARK, -1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, re.escape(END_MARK)), ""), parse_segment
    )


def digest_examples(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation to reconcile examples with the input.

    ``n_turns`` and ``turns_sha256`` cover each newline-terminated role and text parsed from the
    ``last`` example, and are null if there is none. ``loss_chars`` and ``loss_sha256`` cover the
    text in all loss masks, in order. ``formatted_chars`` is the total length of all examples.
    """
    text = F.col("text")
    trained_text = extract_trained_text(text, F.col("loss_start"), F.col("loss_end"))
    conversations = (
        examples.select(
            "conv_id",
            F.struct("n_turns", trained_text.alias("text")).alias("reply"),
            F.when(F.col("last"), parse_turns(text)).alias("turns"),
            F.length(text).alias("length"),
        )
        .groupBy("conv_id")
        .agg(
            F.first("turns", ignorenulls=True).alias("turns"),
            F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
                "trained"
            ),
            F.sum("length").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return conversations.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
