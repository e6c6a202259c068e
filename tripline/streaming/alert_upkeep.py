"""Retention and compaction for the alert tables of long-running streams."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import timestamp_lit, utc
from tripline.operators.patterns import PatternRules
from tripline.plans.store.retention import tidy
from tripline.sources.datasets import read_table, stream_table
from tripline.sources.scratch import materialize, new_scratch_path
from tripline.sources.store import RETENTION
from tripline.sources.table import Step
from tripline.streaming.monitor import TrailingMonitor
from tripline.streaming.ordering import ReorderBuffer
from tripline.streaming.patterns import PatternAlerts
from tripline.streaming.runner import process_available, to_records

_ALERT_INPUT_COLUMNS = (
    "msg_id",
    "topic_partition",
    "arrived_at",
    "log_level",
    "message",
    "log_ts",
)


def compact_alert_tables(
    spark: SparkSession,
    data_dir: str,
    maintenance_times: Sequence[datetime] = (
        utc("2025-06-11 18:00:00"),
        utc("2025-06-12 06:00:00"),
    ),
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Stream the topic into both alert tables, periodically applying retention and compaction.

    Each maintenance run starts once the messages that arrived before its time are processed; the
    final run follows all messages. Returns the retained alerts: `alert_table` (`trailing` or
    `pattern`), `msg_id`, `arrived_at`, and either `error_count` or `rule_id`.
    """
    monitor = TrailingMonitor(spark, new_scratch_path(spark))
    buffer = ReorderBuffer(spark, new_scratch_path(spark), monitor)
    rules = PatternRules(read_table(spark, data_dir, "pattern_rules"))
    patterns = PatternAlerts(spark, new_scratch_path(spark), rules)

    def raise_alerts(records: DataFrame, step: Step) -> None:
        # Only late records need every column. Each stream starts after a flush, so none are late.
        records = materialize(records.select(*_ALERT_INPUT_COLUMNS))
        patterns.process(records, step)
        buffer.process(records.drop("message"), step)

    # The streams also pause half a retention period before each maintenance run.
    *interim_times, final_time = maintenance_times
    pause_times = sorted(
        {*interim_times, *(time - retention / 2 for time in maintenance_times)}
    )
    for since, until in pairwise([None, *pause_times, None]):
        messages = stream_table(spark, data_dir, "log_topic")
        if since:
            messages = messages.where(F.col("arrived_at") >= timestamp_lit(since))
        if until:
            messages = messages.where(F.col("arrived_at") < timestamp_lit(until))
        process_available(to_records(messages), raise_alerts)
        buffer.flush()
        if until is None or until in interim_times:
            tidy([monitor.alerts, patterns], until or final_time, retention)

    trailing_alerts = monitor.alerts.read().withColumn("alert_table", F.lit("trailing"))
    pattern_alerts = patterns.read().withColumn("alert_table", F.lit("pattern"))
    return trailing_alerts.unionByName(pattern_alerts, allowMissingColumns=True).select(
        "alert_table", "msg_id", "rule_id", "arrived_at", "error_count"
    )
