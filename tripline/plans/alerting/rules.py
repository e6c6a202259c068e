"""Table-driven alert rules: trailing-window thresholds and message patterns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import ascii_upper, is_error
from tripline.functions.messages import template
from tripline.operators.joins import join_small_table
from tripline.operators.patterns import PatternRules, validate_pattern_rules
from tripline.operators.records import read_records
from tripline.operators.timeline import ARRIVAL_ORDER, Timeline
from tripline.operators.trailing import expiry_time, count_unexpired
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize

_log = logging.getLogger(__name__)


def filter_valid_threshold_rules(rules: DataFrame) -> DataFrame:
    """Return rules with a log level and a positive window and threshold; log the invalid ones."""
    is_valid = F.expr(
        "(log_level IS NOT NULL AND window_seconds > 0 AND threshold > 0) IS TRUE"
    )
    for rule in rules.where(~is_valid).toLocalIterator():
        _log.warning("threshold rule %s is unusable: %s", rule.rule_id, rule.asDict())
    return rules.where(is_valid)


def evaluate_threshold_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and matching record whose trailing count reaches the threshold."""
    rules = filter_valid_threshold_rules(rules).select(
        ascii_upper("log_level").alias("level"),
        F.col("log_type").alias("rule_type"),
        "rule_id",
        "window_seconds",
        "threshold",
    )
    timestamped_records = records.dropna(subset="log_ts").select(
        *ARRIVAL_ORDER, ascii_upper("log_level").alias("level"), "log_type", "log_ts"
    )
    expires_at = expiry_time(F.lit(True), F.col("window_seconds")).alias("expires_at")
    matches = materialize(
        join_small_table(timestamped_records, rules, ["level"])
        .where("rule_type IS NULL OR rule_type = log_type")
        .select("rule_id", "threshold", *ARRIVAL_ORDER, expires_at)
    )
    return (
        count_unexpired(
            matches, Timeline(matches, ["rule_id"]), {"match_count": "expires_at"}
        )
        .where("match_count >= threshold")
        .select("rule_id", "msg_id", "arrived_at", "match_count")
    )


def rule_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all threshold rules, each with its own level, type, window and threshold.

    A rule is evaluated at every record it matches. Returns `rule_id`, `msg_id`, `arrived_at` and
    `match_count` for each alert. Invalid rules are logged and skipped.
    """
    rules = read_table(spark, data_dir, "threshold_rules")
    return evaluate_threshold_rules(read_records(spark, data_dir), rules)


def backtest_patterns(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute match statistics per rule; `sole_matches` counts rows that no other rule matches."""
    count_exprs = {
        "matches": F.count("*"),
        "error_matches": F.count_if(is_error()),
        "sole_matches": F.count_if(F.size("rule_ids") == 1),
    }
    match_stats = (
        PatternRules(rules)
        .tag(logs)
        .withColumn("rule_id", F.explode("rule_ids"))
        .groupBy("rule_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("log_ts").alias("first_ts"),
            F.max("log_ts").alias("last_ts"),
        )
    )
    all_rules = validate_pattern_rules(rules).select("rule_id", "usable")
    return all_rules.join(match_stats, "rule_id", "left").fillna(0, list(count_exprs))


def pattern_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest pattern rules on stored logs to find invalid, unused, noisy and redundant rules.

    Returns one row per `rule_id` with a `usable` flag, `matches`, `error_matches`, `sole_matches`
    (rows that no other rule matches), `first_ts` and `last_ts`.
    """
    rules = read_table(spark, data_dir, "pattern_rules")
    return backtest_patterns(read_table(spark, data_dir, "all_logs"), rules)


def find_uncovered_templates(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Return templates with errors that match no rule, each with an example message."""
    errors = logs.where(is_error()).dropna(subset="message")
    is_uncovered = F.size("rule_ids") == 0
    return (
        PatternRules(rules)
        .tag(errors)
        .groupBy(template().alias("template"))
        .agg(
            F.count_if(is_uncovered).alias("uncovered"),
            F.count("*").alias("errors"),
            F.min(F.when(is_uncovered, F.col("message"))).alias("example"),
            F.max(F.when(is_uncovered, F.col("log_ts"))).alias("last_ts"),
        )
        .where("uncovered > 0")
    )


def uncovered_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the message templates of stored errors that no pattern rule matches.

    Returns one row per `template` with its total `errors`, the number `uncovered`, an `example` to
    write a rule for, and `last_ts`, the timestamp of the latest unmatched error.
    """
    rules = read_table(spark, data_dir, "pattern_rules")
    return find_uncovered_templates(read_table(spark, data_dir, "all_logs"), rules)
