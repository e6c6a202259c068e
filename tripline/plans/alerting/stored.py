"""Alert rules for stored logs, evaluated in event time since stored rows have no arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import is_error
from tripline.functions.lines import window_alert_line
from tripline.functions.messages import template
from tripline.functions.times import (
    EPOCH,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    epoch_micros,
    timestamp_lit,
    add_seconds,
    utc,
)
from tripline.operators.ranking import top_n_per_group
from tripline.operators.series import with_rolling_sums, sliding_window_sums
from tripline.operators.trailing import AlertRule
from tripline.sources.alert_log import AlertLog
from tripline.sources.datasets import read_table
from tripline.sources.scratch import checkpoint, new_scratch_path
from tripline.sources.table import Step

_POLLER = "poll"


def errors_in_window(logs: DataFrame, now: datetime, window_seconds: int) -> DataFrame:
    """Return errors at most `window_seconds` old as of `now`, including future-dated errors."""
    window_start = timestamp_lit(now - timedelta(seconds=window_seconds))
    return logs.where((F.col("log_ts") >= window_start) & is_error())


def recent_errors(
    spark: SparkSession, data_dir: str, now: datetime = utc("2025-06-09 00:00:00")
) -> DataFrame:
    """Find the stored errors within the five-minute alert window as of `now`.

    Returns the four log columns. Errors dated after `now` are included because the trailing-window
    alert counts them.
    """
    logs = read_table(spark, data_dir, "all_logs")
    return errors_in_window(logs, now, AlertRule().window_seconds)


def replay_alerts(logs: DataFrame, rule: AlertRule) -> DataFrame:
    """Return the distinct timestamps at which `rule` fires, counting tied rows together."""
    counts = (
        logs.dropna(subset="log_ts")
        .groupBy("log_ts")
        .agg(F.count("*").alias("row_count"), F.count_if(is_error()).alias("errors"))
    )
    rolling = with_rolling_sums(
        counts, "log_ts", {"error_count": F.col("errors")}, rule.window_seconds
    )
    return rolling.where(rule.reached()).select("log_ts", "row_count", "error_count")


def replay_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trailing-window alert rule over stored logs.

    Returns each `log_ts` with at least ten errors in the last five minutes (both bounds inclusive),
    along with the `row_count` at that timestamp and the window's `error_count`.
    """
    return replay_alerts(read_table(spark, data_dir, "all_logs"), AlertRule())


def _count_polled_errors(
    logs: DataFrame,
    output_col: str,
    rule: AlertRule,
    poll_seconds: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    errors = logs.where(is_error())
    return sliding_window_sums(
        errors,
        "log_ts",
        {output_col: F.lit(1)},
        rule.window_seconds,
        poll_seconds,
        keys,
    )


def poll_alerts(
    logs: DataFrame, rule: AlertRule, poll_seconds: int = MINUTE
) -> DataFrame:
    """Return polls whose error count strictly exceeds the threshold (other alerts use `>=`)."""
    error_counts = _count_polled_errors(logs, "error_count", rule, poll_seconds)
    return error_counts.where(F.col("error_count") > rule.threshold)


def get_poll_watermark(alert_log: AlertLog, rule: AlertRule) -> datetime | None:
    """Return the event-time lower bound for pending polls, or None before the first poll."""
    last_poll_second = alert_log.last_step(_POLLER)
    if last_poll_second is None:
        return None
    return EPOCH + timedelta(seconds=last_poll_second - rule.window_seconds)


def log_polled_alerts(
    logs: DataFrame,
    alert_log: AlertLog,
    rule: AlertRule,
    poll_seconds: int = MINUTE,
    until: datetime = utc("9999-12-31 23:59:59"),
) -> DataFrame:
    """Run pending polls up to `until`, log one line per alert and return the alerts.

    Only rows within the pending polls' windows are read, and no poll is logged twice.
    """
    watermark = get_poll_watermark(alert_log, rule)
    until_second = epoch_micros(until) // MICROS_PER_SECOND
    is_due = F.unix_seconds("window_end") <= until_second
    logs = logs.where(F.col("log_ts") < timestamp_lit(until))
    if watermark is not None:
        is_due &= F.col("window_end") > add_seconds(
            timestamp_lit(watermark), rule.window_seconds
        )
        logs = logs.where(F.col("log_ts") > timestamp_lit(watermark))
    alerts = checkpoint(poll_alerts(logs, rule, poll_seconds).where(is_due))
    lines = alerts.select(window_alert_line(rule.window_seconds, "window_end"))
    alert_log.append(lines, Step(_POLLER, until_second))
    return alerts


def polled_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the stored table every minute and alert on more than ten errors in five minutes.

    Returns `window_end` (the poll time and the window's exclusive upper bound) and `error_count`.
    Each alert is also written to an alert log.
    """
    alert_log = AlertLog(spark, new_scratch_path(spark))
    return log_polled_alerts(
        read_table(spark, data_dir, "all_logs"), alert_log, AlertRule()
    )


def explain_alerts(logs: DataFrame, rule: AlertRule, top_n: int = 3) -> DataFrame:
    """Return the `top_n` message templates by error count in each polled alert's window."""
    templated = logs.dropna(subset="message").withColumn("template", template())
    counts = _count_polled_errors(
        templated, "template_errors", rule, MINUTE, ["template"]
    )
    return (
        top_n_per_group(
            counts, ["window_end"], [F.desc("template_errors"), "template"], top_n
        )
        .join(poll_alerts(logs, rule), "window_end")
        .select("window_end", "place", "template", "template_errors", "error_count")
    )


def alert_top_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most frequent error templates for each polled alert.

    Returns one row per `window_end` and rank (`place`) with the `template`, its `template_errors`
    and the window's total `error_count`. Ties are broken by template in ascending order.
    """
    return explain_alerts(read_table(spark, data_dir, "all_logs"), AlertRule())


def find_error_rate_alerts(
    logs: DataFrame,
    rule: AlertRule,
    long_seconds: int = HOUR,
    rate_threshold: float = 0.5,
) -> DataFrame:
    """Return minutes where `rule` fires and both windows' error rates exceed `rate_threshold`."""
    minute_counts = logs.groupBy(bucket_start("log_ts", MINUTE).alias("log_ts")).agg(
        F.count("*").alias("rows"), F.count_if(is_error()).alias("errors")
    )

    def find_breaches(prefix: str, seconds: int) -> DataFrame:
        if seconds % MINUTE:
            raise ValueError(f"share windows are whole minutes, got {seconds} seconds")
        value_cols = {f"{prefix}_{name}": F.col(name) for name in ("rows", "errors")}
        sums = sliding_window_sums(minute_counts, "log_ts", value_cols, seconds, MINUTE)
        return sums.where(
            F.col(f"{prefix}_errors") > rate_threshold * F.col(f"{prefix}_rows")
        )

    short = find_breaches("short", rule.window_seconds)
    long = find_breaches("long", long_seconds)
    return short.where(F.col("short_errors") >= rule.threshold).join(long, "window_end")


def error_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when the error rate exceeds 50% over both the last five minutes and the last hour.

    Unlike a count, a rate is independent of traffic volume; at least ten errors are still required.
    Returns `window_end`, `short_rows`, `short_errors`, `long_rows` and `long_errors`.
    """
    return find_error_rate_alerts(read_table(spark, data_dir, "all_logs"), AlertRule())


def score_spikes(logs: DataFrame, baseline_minutes: int = 60) -> DataFrame:
    """Compute z-scores of per-minute error counts by log type against the preceding minutes.

    Minutes without errors count as 0 in the baseline. The standard deviation is floored at 1 when
    scoring, so the first error after an error-free baseline has a finite score.
    """
    counts = (
        logs.where(is_error())
        .dropna(subset="log_ts")
        .groupBy("log_type", bucket_start("log_ts", MINUTE).alias("log_minute"))
        .agg(F.count("*").alias("errors"))
    )
    # Use decimals to keep the variance exact where squared counts would overflow or lose precision.
    errors = F.col("errors").cast("decimal(12,0)")
    moments = {"total": errors, "squares": errors * errors}
    rolling = with_rolling_sums(
        counts, "log_minute", moments, baseline_minutes * MINUTE, ["log_type"]
    )
    total, sum_squares = (F.col(name) - current for name, current in moments.items())
    mean = total.cast("double") / baseline_minutes
    stddev = F.sqrt(sum_squares * baseline_minutes - total * total) / baseline_minutes
    return (
        rolling.withColumns({"baseline_mean": mean, "baseline_sd": stddev})
        .withColumn(
            "score", F.expr("(errors - baseline_mean) / greatest(baseline_sd, 1)")
        )
        .drop(*moments)
    )


def error_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each log type's stored errors per minute against the preceding hour.

    Returns one row per `log_type` and `log_minute` that has `errors`, with the `baseline_mean` and
    `baseline_sd` of the preceding 60 minutes and the z-score (`score`).
    """
    return score_spikes(read_table(spark, data_dir, "all_logs"))
