"""Detect broker stalls, during which no errors reach the alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import is_error
from tripline.functions.times import MICROS_PER_SECOND, micros_between, add_seconds
from tripline.operators.joins import join_intervals
from tripline.operators.records import parse_messages
from tripline.operators.sessions import to_spans
from tripline.operators.timeline import Timeline
from tripline.operators.trailing import AlertRule
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize


def find_stalls(messages: DataFrame, threshold_seconds: int) -> DataFrame:
    """Return `stalled_at` and `resumed_at` for topic-wide arrival gaps over `threshold_seconds`."""
    spans = materialize(to_spans(messages, [], "arrived_at", threshold_seconds))
    return (
        Timeline(spans, order=["bucket"])
        .preceding(spans, "last_at")
        .select(
            F.get("preceding", 0).alias("stalled_at"),
            F.col("first_at").alias("resumed_at"),
        )
        .where(
            micros_between("stalled_at", "resumed_at")
            > threshold_seconds * MICROS_PER_SECOND
        )
    )


def measure_stalls(
    messages: DataFrame,
    rule: AlertRule,
    threshold_seconds: int = 120,
    drain_seconds: int = 120,
) -> DataFrame:
    """Count each stall's delayed records (`held_up`) and the errors that missed the alert window.

    The backlog consists of messages arriving within `drain_seconds` after the stall ends. Only
    those messages are parsed.
    """
    stalls = materialize(find_stalls(messages, threshold_seconds))
    drain_windows = stalls.withColumn(
        "drained_at", add_seconds("resumed_at", drain_seconds)
    )
    arrivals = messages.select("arrived_at", "payload")
    is_missed = is_error() & (
        micros_between("log_ts", "arrived_at") > rule.window_seconds * MICROS_PER_SECOND
    )
    backlogs = (
        parse_messages(
            join_intervals(
                arrivals, "arrived_at", drain_windows, "resumed_at", "drained_at"
            )
        )
        .where("stalled_at < log_ts AND log_ts < resumed_at")
        .groupBy("stalled_at")
        .agg(
            F.count("*").alias("held_up"), F.count_if(is_missed).alias("missed_errors")
        )
    )
    return stalls.join(backlogs, "stalled_at", "left").fillna(0)


def broker_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic-wide stalls and how many errors the trailing alert missed as a result.

    Returns one row per stall of over two minutes with `stalled_at`, `resumed_at`, the count of
    records logged during it and delivered within two minutes of its end (`held_up`), and the
    `missed_errors` among them.
    """
    return measure_stalls(read_table(spark, data_dir, "log_topic"), AlertRule())
