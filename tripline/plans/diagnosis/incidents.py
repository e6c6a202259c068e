"""Incident analysis: join tickets to logs to measure their impact and alert coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import messages as forms
from tripline.functions.levels import is_error
from tripline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_number,
    micros_between,
    add_seconds,
)
from tripline.functions.wire import may_be_error
from tripline.operators.joins import join_intervals
from tripline.operators.ranking import top_n_per_group
from tripline.operators.records import read_records
from tripline.operators.timeline import Timeline
from tripline.operators.trailing import AlertRule
from tripline.plans.alerting.stored import poll_alerts
from tripline.sources.datasets import LOG_COLUMNS, read_table
from tripline.sources.scratch import materialize


def read_combined_logs(
    spark: SparkSession, data_dir: str, only: Column | None = None
) -> DataFrame:
    """Return the union of the stored logs and the topic records in `data_dir`."""
    records = read_records(spark, data_dir, only).select(*LOG_COLUMNS)
    return read_table(spark, data_dir, "all_logs").unionByName(records)


def _filter_closed_incidents(incidents: DataFrame) -> DataFrame:
    return incidents.where("closed_at > opened_at").select(
        "incident_id", "opened_at", "closed_at"
    )


def _with_baseline_start(incidents: DataFrame) -> DataFrame:
    """Add `since`, the start of a baseline window of equal duration ending at `opened_at`."""
    duration_us = micros_between("opened_at", "closed_at")
    return incidents.withColumn(
        "since", F.timestamp_micros(F.unix_micros("opened_at") - duration_us)
    )


def measure_impact(logs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Count records, errors, failed orders and baseline errors for each closed incident."""
    closed_incidents = _filter_closed_incidents(incidents)
    failed_order_id = F.when(forms.is_failed_payment(), forms.order_id()).alias(
        "order_id"
    )
    log_counts = logs.groupBy("log_ts", failed_order_id).agg(
        F.count("*").alias("rows"), F.count_if(is_error()).alias("errors")
    )
    in_incident = F.col("log_ts") >= F.col("opened_at")
    impact = (
        join_intervals(
            log_counts,
            "log_ts",
            _with_baseline_start(closed_incidents),
            "since",
            "closed_at",
        )
        .where("log_ts < closed_at")
        .groupBy("incident_id")
        .agg(
            F.sum(F.when(in_incident, F.col("rows"))).alias("records"),
            F.sum(F.when(in_incident, F.col("errors"))).alias("errors"),
            F.count_distinct(F.when(in_incident, F.col("order_id"))).alias(
                "failed_orders"
            ),
            F.sum(F.when(~in_incident, F.col("errors"))).alias("errors_before"),
        )
    )
    return (
        closed_incidents.select("incident_id")
        .join(impact, "incident_id", "left")
        .fillna(0)
    )


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each incident's impact against a baseline window of equal duration just before it.

    Reads both the stored logs and the topic. Returns each closed ticket's `incident_id` with
    its `records`, `errors`, distinct `failed_orders` and `errors_before`.
    """
    logs = read_combined_logs(spark, data_dir)
    return measure_impact(logs, read_table(spark, data_dir, "incidents"))


def find_signatures(logs: DataFrame, incidents: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each closed incident's `top_n` error templates, ranked by increase over baseline."""
    errors = logs.where(is_error()).dropna(subset="message")
    error_counts = errors.groupBy("log_ts", forms.template().alias("template")).count()
    in_incident = F.col("log_ts") >= F.col("opened_at")
    count = F.col("count")
    increased_templates = (
        join_intervals(
            error_counts,
            "log_ts",
            _with_baseline_start(_filter_closed_incidents(incidents)),
            "since",
            "closed_at",
        )
        .where("log_ts < closed_at")
        .groupBy("incident_id", "template")
        .agg(
            F.sum(F.when(in_incident, count).otherwise(0)).alias("errors"),
            F.sum(F.when(in_incident, 0).otherwise(count)).alias("errors_before"),
        )
        .where("errors > errors_before")
    )
    order_by = [F.col("errors_before") - F.col("errors"), "template"]
    ranked = top_n_per_group(increased_templates, ["incident_id"], order_by, top_n)
    return ranked.select("incident_id", "place", "template", "errors", "errors_before")


def incident_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the error templates that characterize each incident, to help identify recurrences.

    Returns, for each closed ticket's `incident_id` and rank (`place`, 1 to 3), the `template` with
    its `errors` during the incident and its baseline `errors_before`.
    """
    logs = read_combined_logs(spark, data_dir, only=may_be_error())
    return find_signatures(logs, read_table(spark, data_dir, "incidents"))


def measure_detection(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the polled alert count and time to first alert for each closed incident."""
    closed_incidents = _filter_closed_incidents(incidents)
    detected = (
        join_intervals(alerts, "window_end", closed_incidents, "opened_at", "closed_at")
        .groupBy("incident_id")
        .agg(F.count("*").alias("alerts"), F.min("window_end").alias("first_alert_at"))
    )
    delay = F.floor(
        micros_between("opened_at", "first_alert_at") / MICROS_PER_SECOND
    ).alias("delay_seconds")
    return (
        closed_incidents.join(detected, "incident_id", "left")
        .fillna({"alerts": 0})
        .select("incident_id", "alerts", "first_alert_at", delay)
    )


def incident_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which incidents the polled alert rule would have detected, and how quickly.

    Returns each closed ticket's `incident_id` with the number of `alerts` while it was open,
    `first_alert_at` and `delay_seconds`. The last two are null for a missed incident.
    """
    alerts = poll_alerts(
        read_combined_logs(spark, data_dir, only=may_be_error()), AlertRule()
    )
    return measure_detection(alerts, read_table(spark, data_dir, "incidents"))


def find_unticketed_runs(
    alerts: DataFrame, incidents: DataFrame, default_duration_seconds: int = HOUR
) -> DataFrame:
    """Find runs of consecutive per-minute alerts in which no alert falls within a ticket.

    A ticket with a null `closed_at` is assumed to last `default_duration_seconds`. Without this
    limit, a ticket left open by mistake would match every later outage.
    """
    alerts = materialize(alerts)
    effective_closed_at = F.coalesce(
        "closed_at", add_seconds("opened_at", default_duration_seconds)
    )
    incidents = incidents.withColumn("closed_at", effective_closed_at)
    ticketed_alerts = (
        join_intervals(
            alerts,
            "window_end",
            _filter_closed_incidents(incidents),
            "opened_at",
            "closed_at",
        )
        .groupBy("window_end")
        .agg(F.count("*").alias("tickets"))
    )
    # Gaps and islands: the minute index minus the row number is constant within a run.
    return (
        Timeline(alerts, order=["window_end"])
        .running_sums(alerts.withColumn("place", F.lit(1)), ["place"])
        .join(ticketed_alerts, "window_end", "left")
        .groupBy((bucket_number("window_end", MINUTE) - F.col("place")).alias("run"))
        .agg(
            F.min("window_end").alias("first_alert_at"),
            F.max("window_end").alias("last_alert_at"),
            F.count("*").alias("alerts"),
            F.max("error_count").alias("peak_count"),
            F.max("tickets").alias("tickets"),
        )
        .where("tickets IS NULL")
        .drop("run", "tickets")
    )


def unticketed_alert_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert runs with no matching ticket: false positives or unreported outages.

    Returns each run of consecutive polled alerts, from `first_alert_at` to `last_alert_at`, with
    the number of `alerts` and the `peak_count`.
    """
    alerts = poll_alerts(
        read_combined_logs(spark, data_dir, only=may_be_error()), AlertRule()
    )
    return find_unticketed_runs(alerts, read_table(spark, data_dir, "incidents"))
