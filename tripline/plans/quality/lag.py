"""Arrival lag and clock skew: the difference between event time and arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import is_error
from tripline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    bucket_start,
    micros_between,
)
from tripline.operators.records import read_records
from tripline.operators.timeline import Timeline
from tripline.operators.trailing import AlertRule
from tripline.sources.scratch import materialize

_PERCENTS = (50, 95, 99)


def classify_lags(records: DataFrame, window_seconds: int) -> DataFrame:
    """Count null-timestamp, future-dated, on-time and late records per arrival hour."""
    lag = F.col("lag")
    window_us = window_seconds * MICROS_PER_SECOND
    return (
        records.withColumn("lag", micros_between("log_ts", "arrived_at"))
        .groupBy(bucket_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(lag.isNull()).alias("untimed"),
            F.count_if(lag < 0).alias("future_dated"),
            F.count_if(lag.between(0, window_us)).alias("in_time"),
            F.count_if(lag > window_us).alias("too_late"),
            F.count_if((lag > window_us) & is_error()).alias("missed_errors"),
            F.max(lag).alias("max_lag_us"),
        )
    )


def arrival_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records per hour arrive too late for the five-minute alert window.

    Returns one row per `arrival_hour` with the `records` count, its breakdown into `untimed`,
    `future_dated`, `in_time` and `too_late`, the late errors (`missed_errors`) and `max_lag_us`.
    """
    return classify_lags(read_records(spark, data_dir), AlertRule().window_seconds)


def estimate_lag_percentiles(records: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate lag percentiles per arrival hour, with relative rank error up to 1 / `accuracy`."""
    quantiles = [percent / 100 for percent in _PERCENTS]
    lags = F.percentile_approx(
        micros_between("log_ts", "arrived_at"), quantiles, accuracy
    )
    columns = [
        lags[index].alias(f"p{percent}_us") for index, percent in enumerate(_PERCENTS)
    ]
    return (
        records.dropna(subset="log_ts")
        .groupBy(bucket_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(F.count("*").alias("records"), *columns)
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly median and tail latency between logging and arrival.

    Returns one row per `arrival_hour` with the count of timestamped `records` and the lag
    percentiles `p50_us`, `p95_us` and `p99_us`, estimated from a bounded-size sketch.
    """
    return estimate_lag_percentiles(read_records(spark, data_dir))


def measure_clock_skew(records: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Classify each producer's clock by the exact lower median of `log_ts` minus `arrived_at`."""
    skews = materialize(
        records.dropna(subset=["producer_id", "log_ts"]).select(
            "producer_id",
            micros_between("arrived_at", "log_ts").alias("skew"),
            "msg_id",
        )
    )
    medians = Timeline(skews, ["producer_id"], ["skew", "msg_id"]).middle_rows(skews)
    skew_stats = skews.groupBy("producer_id").agg(
        F.count("*").alias("records"),
        F.min("skew").alias("min_skew_us"),
        F.max("skew").alias("max_skew_us"),
    )
    median = F.col("skew")
    limit_us = tolerance_seconds * MICROS_PER_SECOND
    clock_state = (
        F.when(median > limit_us, "fast")
        .when(median < -limit_us, "slow")
        .otherwise("ok")
    )
    return skew_stats.join(medians, "producer_id").select(
        "producer_id",
        "records",
        median.alias("median_skew_us"),
        "min_skew_us",
        "max_skew_us",
        clock_state.alias("clock_state"),
    )


def producer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clock skew, which can make errors miss the alert window or stay in it too long.

    Skew is event time minus arrival time. Returns one row per `producer_id` with `records`,
    `median_skew_us`, `min_skew_us`, `max_skew_us` and `clock_state`: fast or slow if the median
    is off by more than a minute, otherwise ok.
    """
    return measure_clock_skew(read_records(spark, data_dir))
