"""Measure consumer lag on the topic and the errors that alerting missed as a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import is_error
from tripline.functions.times import micros_between, add_seconds
from tripline.functions.wire import may_be_error
from tripline.operators.records import parse_messages
from tripline.operators.timeline import Timeline
from tripline.operators.trailing import AlertRule, expiry_time
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize_with_count


def find_lag_episodes(
    reads: DataFrame, rule: AlertRule = AlertRule(), overdue_seconds: int = 120
) -> DataFrame:
    """Find the intervals in which a topic partition had messages unread for over `overdue_seconds`.

    The backlog is a running sum of +1 when a message becomes overdue and -1 when it is read. An
    episode starts whenever the backlog rises from zero.
    """
    overdue_at = add_seconds("arrived_at", overdue_seconds)
    is_missed = expiry_time(is_error(), rule.window_seconds) < F.col("read_at")
    overdue_records = parse_messages(
        reads.where(F.col("read_at") > overdue_at), only=may_be_error()
    )
    deltas, row_count = materialize_with_count(
        overdue_records.select(
            "topic_partition",
            micros_between("arrived_at", "read_at").alias("wait_us"),
            is_missed.alias("is_missed"),
            F.posexplode(F.array(overdue_at, "read_at")).alias("is_read", "at"),
        )
        .groupBy("topic_partition", "at")
        .agg(
            F.expr("sum(1 - 2 * is_read) AS change"),
            F.expr("sum(is_read) AS messages"),
            F.expr("max(wait_us) AS wait_us"),
            F.expr("count_if(is_missed AND is_read = 1) AS missed"),
        )
    )
    timeline = Timeline(deltas, ["topic_partition"], ["at"], size=row_count)
    backlogs = timeline.running_sums(
        deltas.withColumn("backlog", F.col("change")), ["backlog"]
    )
    is_episode_start = F.expr("int(backlog > 0 AND backlog = change)")
    return (
        timeline.running_sums(
            backlogs.withColumn("episode", is_episode_start), ["episode"]
        )
        .groupBy("topic_partition", "episode")
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("caught_up_at"),
            F.sum("messages").alias("messages"),
            F.max("backlog").alias("peak_overdue"),
            F.max("wait_us").alias("max_wait_us"),
            F.sum("missed").alias("missed_errors"),
        )
        .drop("episode")
    )


def consumer_lag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the episodes in which consumer lag exceeded two minutes on each topic partition.

    Returns each `topic_partition` and episode, from `started_at` to `caught_up_at`, with its
    overdue `messages`, peak backlog (`peak_overdue`), `max_wait_us` and `missed_errors`: errors
    that arrived inside the alert window but had expired from it by the time they were read.
    """
    return find_lag_episodes(read_table(spark, data_dir, "log_reads"))
