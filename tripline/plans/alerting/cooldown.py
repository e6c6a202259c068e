"""Trailing-window alerts with a cooldown that suppresses further alerts after one is sent.

Whether an alert is sent depends on the last one sent, so the rule appears sequential. It can be
parallelized by linking each alert to the first alert after its cooldown, regardless of whether it
is sent itself. Traversing these links from the first alert yields the sent alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import add_seconds
from tripline.operators.graphs import follow_chain
from tripline.operators.records import read_records
from tripline.operators.timeline import Timeline
from tripline.operators.trailing import AlertRule, count_trailing_errors
from tripline.sources.scratch import materialize


def _link_alert_times(alert_times: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Link each timestamp's first alert (`node`) to the first alert after its cooldown (`next`).

    Both are zero-based indexes from one running count, read at the cooldown's start and end.
    """
    ends = alert_times.select(
        add_seconds("arrived_at", cooldown_seconds).alias("arrived_at"),
        F.lit(0).alias("alerts"),
    )
    # Cooldown end rows have a null msg_id, so they sort before alerts with the same timestamp.
    bounds = alert_times.unionByName(ends, allowMissingColumns=True).withColumn(
        "seen", F.col("alerts")
    )
    start_ts = add_seconds(
        "arrived_at", F.when(F.isnull("msg_id"), -cooldown_seconds).otherwise(0)
    )
    return (
        Timeline(bounds)
        .running_sums(bounds, ["seen"])
        .groupBy(start_ts.alias("arrived_at"))
        .agg(
            F.max("msg_id").alias("msg_id"),
            F.max("error_count").alias("error_count"),
            F.min(F.col("seen") - F.col("alerts")).alias("node"),
            F.max("seen").alias("next"),
        )
    )


def apply_cooldown(alerts: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Return the sent alerts, each with the number of alerts `suppressed` during its cooldown."""
    if cooldown_seconds <= 0:
        raise ValueError(f"the cooldown must be positive, got {cooldown_seconds}")
    alert_times = materialize(
        alerts.groupBy("arrived_at").agg(
            F.min("msg_id").alias("msg_id"),
            F.min_by("error_count", "msg_id").alias("error_count"),
            F.count("*").alias("alerts"),
        )
    )
    links = materialize(_link_alert_times(alert_times, cooldown_seconds))
    sent_alerts = links.join(follow_chain(links, start=0), "node", "semi")
    suppressed_count = (F.col("next") - F.col("node") - 1).alias("suppressed")
    return sent_alerts.select("msg_id", "arrived_at", "error_count", suppressed_count)


def alerts_with_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle trailing-window alerts to at most one every five minutes.

    Returns `msg_id`, `arrived_at` and `error_count` for each sent alert, plus the number
    `suppressed` after it. The cooldown starts at the last sent alert; suppressed alerts do not
    extend it.
    """
    rule = AlertRule()
    error_counts = count_trailing_errors(
        read_records(spark, data_dir), rule.window_seconds
    )
    return apply_cooldown(error_counts.where(rule.reached()), cooldown_seconds=300)
