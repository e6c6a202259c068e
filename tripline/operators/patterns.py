"""Regex rule matching for log messages.

Rules are compiled into the query plan, so matching needs no join or shuffle, and each regex is
compiled once per task instead of once per row.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripline.sources.scratch import materialize

_log = logging.getLogger(__name__)

_SIMPLE_ESCAPE = re.compile(r"\\(?:[^0-9A-Za-z]|[AbBdDfnrsStwWzZ])")
_SIMPLE_CLASS = re.compile(r"\[\^?+[^\[\]]+\]")
_UNSUPPORTED_SYNTAX = re.compile(r"[\[\]]|\(\?(?!:)")
_INNERMOST_GROUP = re.compile(r"\([^()]*\)")
_NON_LITERAL = re.compile(r"(?s).(?:[?*]|\{[^}]*\})+|\{[^}]*\}|[.^$+?*]")


def validate_pattern_rules(rules: DataFrame) -> DataFrame:
    """Add `usable`, which is true if the pattern is non-null and compiles as a Java regex."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), "rule_pattern"
    )
    return rules.withColumn("usable", compiled.isNotNull())


def extract_required_literals(pattern: str) -> list[str]:
    """Return literals such that every match of a valid `pattern` contains at least one.

    Non-literal syntax is masked, and each alternative contributes its longest remaining literal.
    Patterns with flags or unsupported syntax yield the empty string, which filters nothing out.
    """
    masked = _SIMPLE_ESCAPE.sub(".", pattern)
    if "\\" in masked or _UNSUPPORTED_SYNTAX.search(
        masked := _SIMPLE_CLASS.sub(".", masked)
    ):
        return [""]
    while _INNERMOST_GROUP.search(masked):
        masked = _INNERMOST_GROUP.sub(".", masked)
    return [max(_NON_LITERAL.split(branch), key=len) for branch in masked.split("|")]


def matches_pattern(pattern: str) -> Column:
    """Return whether `pattern` matches anywhere in `message`.

    A substring prefilter avoids evaluating the regex for nearly all messages.
    """
    message = F.col("message")
    return reduce(
        or_, map(message.contains, extract_required_literals(pattern))
    ) & message.rlike(pattern)


def _compile(rules: Sequence[Row]) -> Column:
    """Build an array column of matching rule IDs, logging the rules that failed validation."""
    sentinel = max((rule.rule_id for rule in rules), default="") + "~"
    exprs = [F.lit(sentinel)]
    for rule in rules:
        if rule.usable:
            exprs.append(
                F.when(matches_pattern(rule.rule_pattern), rule.rule_id).otherwise(
                    sentinel
                )
            )
        else:
            _log.warning(
                "pattern rule %s is unusable: %r", rule.rule_id, rule.rule_pattern
            )
    # Use a sentinel: dropping nulls with `array_compact` would disable codegen for the patterns.
    return F.array_remove(F.array(*exprs), sentinel)


class PatternRules:
    """Matcher for a table of `rule_id` and `rule_pattern`. Invalid rules are logged and skipped.

    A query plan holds at most `per_pass` rules. Larger tables take additional passes over
    materialized results, each collecting only its own rules. Streams are matched per micro-batch.
    """

    def __init__(self, rules: DataFrame, per_pass: int = 2_000):
        rule_rows = validate_pattern_rules(rules).orderBy("rule_id").take(per_pass + 1)
        self._found = _compile(rule_rows[:per_pass])
        self._per_pass = per_pass
        self._rest = None
        if len(rule_rows) > per_pass:
            self._rest = rules.where(F.col("rule_id") >= rule_rows[-1].rule_id)

    def _tag_once(self, df: DataFrame) -> DataFrame:
        rule_ids = (
            F.concat("rule_ids", self._found)
            if "rule_ids" in df.columns
            else self._found
        )
        # The generator blocks predicate pushdown, which would re-evaluate every pattern.
        return df.withColumn("rule_ids", F.explode(F.array(rule_ids)))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add `rule_ids`, the array of rules that match the message; empty for a null message."""
        rules, tagged = self, self._tag_once(df)
        while rules._rest is not None:
            rules = PatternRules(rules._rest, self._per_pass)
            tagged = rules._tag_once(materialize(tagged))
        return tagged

    def matches(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and matching rule, with `rule_id` added."""
        return (
            self.tag(df).withColumn("rule_id", F.explode("rule_ids")).drop("rule_ids")
        )
