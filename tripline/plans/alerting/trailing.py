"""Trailing-window error alerts on a captured topic, and analyses for reducing alert noise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import ERROR, has_exact_level, is_error
from tripline.functions.lines import window_status_line
from tripline.functions.times import (
    HOUR,
    MINUTE,
    bucket_number,
    bucket_start,
    add_seconds,
)
from tripline.operators.records import read_records
from tripline.operators.timeline import ARRIVAL_ORDER, Timeline
from tripline.operators.trailing import (
    AlertRule,
    count_trailing_errors,
    materialize_error_arrivals,
    expiry_time,
    count_unexpired,
)
from tripline.sources.scratch import materialize


def with_status_lines(records: DataFrame, window_seconds: int) -> DataFrame:
    """Return the trailing `error_count` and `status_line` the monitor reports for each record."""
    error_counts = count_trailing_errors(records, window_seconds)
    return error_counts.withColumn("status_line", window_status_line(window_seconds))


def trailing_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-minute error count for each timestamped record in the topic.

    Returns `msg_id`, `arrived_at`, `error_count` and the `status_line` the monitor would print.
    Counts cover the current record and earlier arrivals; `msg_id` breaks arrival-time ties.
    """
    return with_status_lines(read_records(spark, data_dir), AlertRule().window_seconds)


def find_episodes(records: DataFrame, rule: AlertRule) -> DataFrame:
    """Group consecutive alerts into episodes that end on a non-alerting record, never a timeout."""
    arrivals = materialize_error_arrivals(records, rule.window_seconds)
    timeline = Timeline(arrivals)
    is_alerting = rule.reached()
    no_alert_flag = (~is_alerting).cast("long")
    candidates = (
        count_unexpired(arrivals, timeline)
        .withColumn(
            "may_resolve", F.lag(is_alerting, default=True).over(timeline.within_slice)
        )
        .where(is_alerting | F.col("may_resolve"))
    )
    # Gaps and islands: an episode's alerts and its resolving record are preceded by the same
    # number of non-alerting records.
    return (
        timeline.running_sums(
            candidates.withColumn("calm_so_far", no_alert_flag), ["calm_so_far"]
        )
        .groupBy((F.col("calm_so_far") - no_alert_flag).alias("episode"))
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER))["msg_id"].alias("first_msg_id"),
            F.min("arrived_at").alias("started_at"),
            F.max(F.when(is_alerting, F.col("arrived_at"))).alias("last_alert_at"),
            F.max(F.when(~is_alerting, F.col("arrived_at"))).alias("resolved_at"),
            F.count_if(is_alerting).alias("alerts"),
            F.max("error_count").alias("peak_count"),
        )
        .where("alerts > 0")
        .drop("episode")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic's per-record alerts into episodes.

    Returns each episode's `first_msg_id`, `started_at`, `last_alert_at`, number of `alerts` and
    `peak_count`. `resolved_at` is the arrival time of the non-alerting record that ended the
    episode, or null if it is ongoing.
    """
    return find_episodes(read_records(spark, data_dir), AlertRule())


def _count_level_changes(
    records: DataFrame, windows: Sequence[int], thresholds: Sequence[int]
) -> DataFrame:
    """Count records by `minute`, `levels` and the previous record's levels (`before`).

    For each window, `levels` holds the highest threshold the record's count reaches, or -1.
    Its low cardinality keeps the result small, yet sufficient to evaluate every setting.
    """
    counts = {f"count_{seconds}": f"expires_{seconds}" for seconds in windows}
    expiries = [
        expiry_time(is_error(), seconds).alias(f"expires_{seconds}")
        for seconds in windows
    ]
    arrivals = materialize(
        records.dropna(subset="log_ts").select(*ARRIVAL_ORDER, *expiries)
    )
    timeline = Timeline(arrivals)

    def get_level(count_col: str) -> Column:
        reached = (
            F.when(F.col(count_col) >= threshold, threshold) for threshold in thresholds
        )
        return F.greatest(F.lit(-1), *reached)

    error_counts = count_unexpired(arrivals, timeline, counts)
    minute = bucket_number("arrived_at", MINUTE).alias("minute")
    return (
        timeline.preceding(
            error_counts.withColumn("levels", F.array(*map(get_level, counts))),
            "levels",
        )
        .groupBy(minute, "levels", F.get("preceding", 0).alias("before"))
        .count()
    )


def sweep_settings(
    records: DataFrame, windows: Sequence[int], thresholds: Sequence[int]
) -> DataFrame:
    """Count alerts, episodes and alerting minutes per window and threshold with a single sort."""
    transitions = _count_level_changes(records, windows, thresholds)
    # A zero-count placeholder row ensures every setting has a result, even for an empty topic.
    placeholder = records.sparkSession.sql("SELECT 0 AS count")

    def is_alerting(levels_col: str) -> Column:
        return F.coalesce(F.get(levels_col, "window_no"), F.lit(-1)) >= F.col(
            "threshold"
        )

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        transitions.unionByName(placeholder, allowMissingColumns=True)
        .select(
            "*", F.posexplode(F.lit(list(windows))).alias("window_no", "window_seconds")
        )
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("window_seconds", "threshold", "minute")
        .agg(
            count_records_if(is_alerting("levels")).alias("alerts"),
            count_records_if(is_alerting("levels") & ~is_alerting("before")).alias(
                "episodes"
            ),
        )
        .groupBy("window_seconds", "threshold")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum("episodes").alias("episodes"),
            F.count_if(F.col("alerts") > 0).alias("alert_minutes"),
        )
    )


def alert_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trailing-window alert volume for 20 combinations of window and threshold.

    Returns one row per `window_seconds` and `threshold` with counts of `alerts`, `episodes` and
    `alert_minutes`. All counts are 0 for a setting that never fires.
    """
    records = read_records(spark, data_dir)
    return sweep_settings(records, (60, 300, 900, 3_600), (5, 10, 100, 1_000, 10_000))


def compare_alerts(records: DataFrame, rule: AlertRule) -> DataFrame:
    """Classify each `batch_id` by which alerts fire: batch, trailing-window, both or neither."""
    arrivals = materialize(
        records.select(
            *ARRIVAL_ORDER,
            "batch_id",
            has_exact_level(ERROR).alias("is_batch_error"),
            F.col("log_ts").isNotNull().alias("is_timed"),
            expiry_time(is_error(), rule.window_seconds).alias("expires_at"),
        )
    )
    batch_fired = F.col("batch_errors") >= rule.threshold
    trailing_fired = F.col("trailing_alerts") > 0
    verdict = (
        F.when(batch_fired & trailing_fired, "both")
        .when(batch_fired, "batch_only")
        .when(trailing_fired, "trailing_only")
        .otherwise("neither")
    )
    return (
        count_unexpired(arrivals, Timeline(arrivals))
        .groupBy("batch_id")
        .agg(
            F.count_if("is_batch_error").alias("batch_errors"),
            F.count_if(F.col("is_timed") & rule.reached()).alias("trailing_alerts"),
        )
        .withColumn("verdict", verdict)
    )


def batch_versus_trailing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the micro-batch alert with the trailing-window alert on the topic.

    Returns one row per `batch_id` with `batch_errors`, `trailing_alerts` and a `verdict`: both,
    batch_only, trailing_only or neither.
    """
    return compare_alerts(read_records(spark, data_dir), AlertRule())


def count_phantom_alerts(
    records: DataFrame, rule: AlertRule, max_skew_seconds: int = 60
) -> DataFrame:
    """Count alerts per hour that fire only due to errors dated over `max_skew_seconds` ahead.

    The window has no upper bound, so a few errors from a skewed clock can keep the alert firing
    for the duration of the skew.
    """
    is_within_tolerance = F.col("log_ts") <= add_seconds("arrived_at", max_skew_seconds)
    arrivals = materialize(
        records.dropna(subset="log_ts").select(
            *ARRIVAL_ORDER,
            expiry_time(is_error(), rule.window_seconds).alias("any_until"),
            expiry_time(is_error() & is_within_tolerance, rule.window_seconds).alias(
                "credible_until"
            ),
        )
    )
    counts = {"error_count": "any_until", "credible": "credible_until"}
    is_false_positive = rule.reached() & (F.col("credible") < rule.threshold)
    return (
        count_unexpired(arrivals, Timeline(arrivals), counts)
        .groupBy(bucket_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count_if(rule.reached()).alias("alerts"),
            F.count_if(is_false_positive).alias("phantom_alerts"),
            F.max(F.col("error_count") - F.col("credible")).alias(
                "peak_phantom_errors"
            ),
        )
    )


def phantom_alerts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false-positive trailing-window alerts caused by future-dated errors, per hour.

    Returns one row per `arrival_hour` with `alerts`, `phantom_alerts` (those that would not have
    fired without the future-dated errors) and `peak_phantom_errors`.
    """
    return count_phantom_alerts(read_records(spark, data_dir), AlertRule())
