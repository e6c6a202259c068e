"""Convert conversations into training examples, one per assistant reply.

Each example contains all turns up to and including its reply. The loss covers only that reply:

    <|user|>
    What is a byte?</s>
    <|assistant|>
    Eight bits.</s>

To prevent turn injection, control tokens in the text are escaped by inserting a backslash after
their first character. Tokens that already have backslashes there get one more, so escaping is
reversible.

Uses only built-in DataFrame functions and shuffles the turns once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
TRAINED_ROLE = "assistant"

# Maps the first character of each control token to a regex for the rest. Covers this template's
# tokens and the special tokens of other common chat tokenizers.
_CONTROL_PATTERNS = {"<": r"\||/?s>", "|": ">", "[": r"/?INST\]"}
_TASK_BYTES = 16 << 20


def _control_escape_pattern(infix: str) -> str:
    """Build a regex matching `infix` after the first character of a possibly escaped token."""
    return "|".join(
        rf"(\{first}){infix}(?=\\*+(?:{rest}))"
        for first, rest in _CONTROL_PATTERNS.items()
    )


def escape(text: Column) -> Column:
    """Escape the control tokens in `text`. Use `unescape` to restore the original."""
    return F.regexp_replace(text, _control_escape_pattern(""), r"$1$2$3\\")


def unescape(text: Column) -> Column:
    """Restore text that was escaped by `escape`."""
    unescaped = F.regexp_replace(text, _control_escape_pattern(r"\\"), "$1$2$3")
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def _render_conversations(turns_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its rendered `bytes` and example boundaries (`cuts`)."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = F.concat(F.lit(ROLE_OPEN), escape(F.col("role")), F.lit(ROLE_CLOSE))
    rendered_turns_df = (
        turns_df.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat(header, "body", F.lit(TURN_END)))
        .select(
            "conv_id",
            F.row_number().over(turn_window).alias("n_turns"),
            F.sum(F.octet_length("piece")).over(cumulative_window).alias("end_byte"),
            (F.sum(F.length("piece")).over(cumulative_window) - len(TURN_END)).alias(
                "body_end"
            ),
            F.length("body").alias("body_chars"),
            (F.col("role") == TRAINED_ROLE).alias("is_reply"),
            "piece",
        )
    )
    boundary = F.struct("n_turns", "end_byte", "body_end", "body_chars", "is_reply")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(boundary.alias("cut"), "piece"))
    )
    return (
        rendered_turns_df.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .selectExpr(
            "conv_id",
            "binary(array_join(turns.piece, '')) AS bytes",
            "filter(turns.cut, cut -> cut.is_reply OR cut.n_turns = size(turns)) AS cuts",
        )
    )


def _explode_examples(conversations_df: DataFrame) -> DataFrame:
    return conversations_df.select("conv_id", "bytes", F.inline("cuts")).selectExpr(
        "conv_id",
        "bigint(n_turns) AS n_turns",
        "string(substring(bytes, 1, end_byte)) AS formatted",
        "body_end - if(is_reply, body_chars, 0) AS loss_start",
        "body_end AS loss_end",
        "is_reply AS trainable",
        "end_byte = octet_length(bytes) AS is_whole",
    )


def split_examples_by_size(
    turns_df: DataFrame, task_bytes: int = _TASK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the `prefix_examples` rows separately for regular and oversized conversations.

    Regular examples stay partitioned by conversation. Output size is quadratic in the number of
    turns, so a conversation that yields more than `task_bytes` is split across tasks to avoid skew.
    """
    total_bytes_sql = "aggregate(cuts.end_byte, 0L, (a, b) -> a + b)"
    n_partitions = int(turns_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    conversations_df = _render_conversations(turns_df).withColumn(
        "parts",
        F.expr(
            f"int(least(ceil({total_bytes_sql} / {task_bytes}), size(cuts), {n_partitions}))"
        ),
    )
    salted_df = (
        conversations_df.where("parts > 1")
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .withColumn(
            "cuts", F.expr("filter(cuts, (cut, place) -> place % parts = part)")
        )
        .repartition(n_partitions, "conv_id", "part")
    )
    return _explode_examples(conversations_df.where("parts = 1")), _explode_examples(
        salted_df
    )


def prefix_examples(turns_df: DataFrame, task_bytes: int = _TASK_BYTES) -> DataFrame:
    """Build one example per assistant turn from rows of `conv_id`, `turn`, `role` and `text`.

    Each example has `conv_id`, `n_turns`, the `formatted` text, and the reply's span
    `[loss_start, loss_end)` in zero-based code points. Turns after the last reply are kept in one
    extra example with an empty span and `trainable` set to false. `is_whole` marks the example
    that contains all turns.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows become repeated
    turns. A null role or text is treated as empty, and rows with a null ID form one conversation.
    Texts are never truncated, so each conversation, like its last example, must fit in one row.
    Other columns are ignored, and empty input produces empty output.
    """
    regular_df, oversized_df = split_examples_by_size(turns_df, task_bytes)
    return regular_df.union(oversized_df)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def reconstruct_conversations(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from only the example texts and loss spans.

    `n_turns` and `turns_sha256` (over role, newline, text, newline for each turn) come from parsing
    the `is_whole` example. `loss_chars` and `loss_sha256` cover the unescaped text of all loss
    spans, in order. `formatted_chars` and `n_examples` measure the output size.
    """
    loss_text = F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")
    turn_lines_sql = (
        "transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n'))"
    )
    return (
        examples_df.select(
            "conv_id",
            F.struct("n_turns", unescape(loss_text).alias("text")).alias("reply"),
            F.when(F.col("is_whole"), parse_turns(F.col("formatted"))).alias("turns"),
            F.length("formatted").alias("chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("long").alias("n_turns"),
            F.max(F.expr(f"sha2(array_join({turn_lines_sql}, ''), 256)")).alias(
                "turns_sha256"
            ),
            F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
                "loss"
            ),
            F.sum("chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "formatted_chars",
            "n_examples",
        )
    )


def audit_examples(turns_df: DataFrame, task_bytes: int = _TASK_BYTES) -> DataFrame:
    """Build all examples and run `reconstruct_conversations` without shuffling the regular ones."""
    regular_df, oversized_df = split_examples_by_size(turns_df, task_bytes)
    return reconstruct_conversations(regular_df).union(
        reconstruct_conversations(oversized_df)
    )
