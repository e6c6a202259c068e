"""Unsupervised template mining for log messages.

Words containing a digit are masked as variables first. Any other word is a variable if enough lines
differ only in that word (a service name, for example), or if an otherwise identical line already
has a variable there. Masking can produce new matches, so the search repeats until convergence.
Lines are grouped by a hash of their remaining tokens, which avoids pairwise comparison.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.joins import join_small_table, salted_join
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize

VARIABLE = "<*>"

_LETTER = r"[\p{L}\p{M}]"
_WORD_PART = r"[\p{L}\p{M}\p{N}]"


def _masked_message() -> Column:
    """Return the full message with each word that contains a digit replaced by `VARIABLE`."""
    word_with_digit = rf"(?<!{_WORD_PART}){_LETTER}*+\p{{N}}{_WORD_PART}*+"
    return F.regexp_replace("message", word_with_digit, VARIABLE)


def _tokenize(line_col: str) -> Column:
    """Split a line losslessly into words, variable placeholders and other single characters."""
    return F.regexp_extract_all(
        line_col, F.lit(rf"(?s){re.escape(VARIABLE)}|{_LETTER}+|."), 0
    )


def _find_variables(lines: DataFrame, min_variants: int) -> DataFrame:
    """Return the newly detected variable `words` for each `line_id` that has any.

    A line's fingerprint is the XOR of its token hashes. A word's `context`, the fingerprint with
    that word masked, can therefore be computed incrementally without rehashing the line.
    """
    hashes = F.transform("tokens", lambda token, position: F.xxhash64(token, position))
    fingerprint = F.aggregate(
        hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    distinct_lines = (
        lines.dropDuplicates(["line_id"])
        .select("line_id", "line", _tokenize("line").alias("tokens"))
        .withColumn("fingerprint", fingerprint)
    )
    hash_delta = F.xxhash64("word", "place").bitwiseXOR(
        F.xxhash64(F.lit(VARIABLE), "place")
    )
    # Never mask a line's only word, as nothing would be left to identify the line.
    words = materialize(
        distinct_lines.where(F.regexp_count("line", F.lit(f"{_LETTER}+")) > 1)
        .select("line_id", "fingerprint", F.posexplode("tokens").alias("place", "word"))
        .where(F.col("word").rlike(rf"\A{_LETTER}"))
        .groupBy("line_id", "fingerprint", "word")
        .agg(F.bit_xor(hash_delta).bitwiseXOR(F.col("fingerprint")).alias("context"))
    )
    existing_contexts = distinct_lines.select("fingerprint", F.lit(min_variants))
    variable_contexts = (
        words.select("context", F.lit(1).alias("variants"))
        .union(existing_contexts)
        .groupBy("context")
        .agg(F.sum("variants").alias("variants"))
        .where(F.col("variants") >= min_variants)
    )
    variable_words = salted_join(words, variable_contexts, ["context"])
    return variable_words.groupBy("line_id").agg(F.collect_list("word").alias("words"))


def learn_templates(logs: DataFrame, min_variants: int = 5) -> DataFrame:
    """Learn a `template` for each `shape_id`, the hash of a digit-masked message.

    All lines of a message are used, but they are deduplicated after masking so that stack traces
    of different depths share a template.
    """
    exploded_lines = F.posexplode(F.array_distinct(F.split("shape", "\n"))).alias(
        "line_no", "line"
    )
    lines = (
        logs.dropna(subset="message")
        .select(_masked_message().alias("shape"))
        .distinct()
        .withColumn("shape_id", F.md5("shape"))
        .select("shape_id", exploded_lines)
    )
    masked_tokens = F.transform(
        _tokenize("line"),
        lambda token: F.when(F.array_contains("words", token), VARIABLE).otherwise(
            token
        ),
    )
    while True:
        lines = materialize(lines.withColumn("line_id", F.xxhash64("line")))
        new_variables = materialize(_find_variables(lines, min_variants))
        if new_variables.isEmpty():
            break
        lines = salted_join(lines, new_variables, ["line_id"], "left")
        lines = lines.withColumn("line", F.array_join(masked_tokens, "")).drop("words")
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_no", "line")))["line"]
    return (
        lines.groupBy("shape_id")
        .agg(F.array_join(F.array_distinct(sorted_lines), "\n").alias("template"))
        .select("shape_id", F.xxhash64("template").alias("template_id"), "template")
    )


def assign_templates(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Add `template_id` and `template` to the rows that match `templates` on `shape_id`."""
    keyed_logs = logs.dropna(subset="message").withColumn(
        "shape_id", F.md5(_masked_message())
    )
    return join_small_table(keyed_logs, materialize(templates), ["shape_id"]).drop(
        "shape_id"
    )


def mine_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from the stored logs and assign one to every row that has a message.

    Returns the four log columns with `template_id` and `template`, in which `<*>` marks a variable
    word.
    """
    logs = read_table(spark, data_dir, "all_logs")
    return assign_templates(logs, learn_templates(logs))
