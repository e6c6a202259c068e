"""Tests that pattern rules agree with plain regex matching and that invalid rules are logged."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset
from tripline.operators.patterns import (
    PatternRules,
    validate_pattern_rules,
    extract_required_literals,
)
from tripline.plans.alerting.rules import filter_valid_threshold_rules
from tripline.sources.datasets import SCHEMAS, read_table

PATTERNS = [
    "",
    "a",
    "^a",
    "abc",
    "abc?",
    "ab*c",
    "ab{0}c",
    "ab+c",
    "a?",
    "^ab?c",
    "ab|c",
    "a(b|c)",
    "a.c",
    r"a\.c",
    r"a\n",
    "(?i)abc",
    "a(?i:bc)",
    "[ab]c",
    "é+",
    "🖨?x",
    r"a\|b",
    "a b",
    "it's",
]
MESSAGES = [
    "",
    "a",
    "ab",
    "ac",
    "abc",
    "abbc",
    "aBC",
    "c",
    "b\na\n",
    "a.c",
    "éé",
    "x",
    "a|b",
    "a b",
    "it's",
]


@pytest.mark.parametrize("per_pass", [11, len(PATTERNS)])
def test_rules_match_like_regular_expressions(spark, per_pass):
    rules = spark.createDataFrame(
        list(zip(PATTERNS, PATTERNS)), SCHEMAS["pattern_rules"]
    )
    df = spark.createDataFrame(
        [(text,) for text in [*MESSAGES, None]], "message string"
    )
    assert row_multiset(PatternRules(rules, per_pass).matches(df)) == Counter(
        (text, pattern)
        for text in MESSAGES
        for pattern in PATTERNS
        if re.search(pattern, text)
    )


@pytest.mark.parametrize(
    "pattern, texts",
    [
        ("[Cc]ard gateway", ["ard gateway"]),
        (
            r"^No route to \d+(\.\d+){3}|lookup failed",
            ["No route to ", "lookup failed"],
        ),
        ("timeouts?", ["timeout"]),
        ("(?i)timeout", [""]),
    ],
)
def test_extracts_required_literals(pattern, texts):
    assert extract_required_literals(pattern) == texts


def test_random_pattern_matches_always_contain_a_required_literal(spark):
    rng = Random(0)
    tokens = r"a a ab b b ] [ [^ [ab] ( (?: (?i) (?! ) ) | ? * + {0} {2} } . ^ $ \] \b \x61 \Q \E"
    patterns = {
        "".join(rng.choices(tokens.split(), k=1 + n % 7)) for n in range(20_000)
    }
    messages = [
        "".join(chars)
        for length in range(4)
        for chars in product("abA]", repeat=length)
    ]
    rules = spark.createDataFrame(
        [(pattern,) for pattern in patterns], "rule_pattern string"
    )
    matches = row_multiset(
        validate_pattern_rules(rules)
        .where("usable")
        .select("rule_pattern", F.explode(F.lit(messages)).alias("message"))
        .where("message RLIKE rule_pattern")
    )
    assert len(matches) > 50_000
    required_literals = {
        pattern: extract_required_literals(pattern) for pattern in patterns
    }
    for pattern, message in matches:
        assert any(literal in message for literal in required_literals[pattern]), (
            pattern,
            message,
        )


def test_invalid_pattern_rules_are_logged_and_match_nothing(spark, caplog):
    rules = spark.createDataFrame(
        [("draft", None), ("typo", "a(")], SCHEMAS["pattern_rules"]
    )
    df = spark.createDataFrame([("a(",)], "message string")
    assert PatternRules(rules).matches(df).isEmpty()
    assert (
        "rule draft is unusable" in caplog.text
        and "rule typo is unusable" in caplog.text
    )


def test_invalid_threshold_rules_are_logged(spark, odd_dir, caplog):
    valid_rules = filter_valid_threshold_rules(
        read_table(spark, odd_dir, "threshold_rules")
    )
    assert {rule.rule_id for rule in valid_rules.collect()} == {
        "errors",
        "payments",
        "blank",
    }
    for rule_id in ("no level", "no window", "off"):
        assert f"rule {rule_id} is unusable" in caplog.text


def test_invalid_rules_are_logged_without_truncation(spark, caplog):
    columns = (
        "string(id) rule_id",
        "'ERROR' log_level",
        "300 window_seconds",
        "0 threshold",
    )
    assert filter_valid_threshold_rules(spark.range(101).selectExpr(*columns)).isEmpty()
    assert caplog.text.count("is unusable") == 101
