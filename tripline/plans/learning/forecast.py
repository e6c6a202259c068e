"""Forecast routine log volume for capacity planning and for detecting drops in traffic."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import INFO, has_level
from tripline.functions.times import DAY, HOUR, timestamp_lit, add_seconds, utc
from tripline.sources.datasets import read_table

_HOURS_PER_DAY = DAY // HOUR


def forecast_day(
    logs: DataFrame, day_start: datetime, daily_decay: float = 0.95
) -> DataFrame:
    """Return the `forecast` and `actual` INFO row counts for each of the 24 hours from `day_start`.

    An hour's forecast is the weighted mean of the same hour on all earlier days. Each day is
    weighted by its row count, with exponential decay by age. This keeps days before logging began,
    which contain only a few rows with bad timestamps, from biasing the forecast downward.
    """
    start_ts = timestamp_lit(day_start)
    log_ts = F.col("log_ts")
    hour_offset = F.floor(
        (F.unix_seconds(log_ts) - F.unix_seconds(start_ts)) / HOUR
    ).alias("hour")
    info_logs = logs.where(
        (log_ts < timestamp_lit(day_start + timedelta(days=1))) & has_level(INFO)
    )
    target_day_placeholder = logs.sparkSession.range(1, numPartitions=1).withColumn(
        "count", F.lit(0)
    )
    day_offset = F.col("day")
    hour_entry = F.struct(F.pmod("hour", _HOURS_PER_DAY), "count")
    return (
        info_logs.groupBy(hour_offset)
        .count()
        .union(target_day_placeholder)
        .groupBy("hour")
        .agg(F.sum("count").alias("count"))
        .groupBy(F.floor(F.col("hour") / _HOURS_PER_DAY).alias("day"))
        .agg(
            F.map_from_entries(F.collect_list(hour_entry)).alias("counts"),
            F.sum("count").alias("total"),
        )
        .withColumn(
            "weight",
            F.when(day_offset < 0, F.col("total") * F.pow(daily_decay, -day_offset)),
        )
        .withColumn("hour", F.expr(f"explode(sequence(0L, {_HOURS_PER_DAY - 1}))"))
        .withColumn("rows", F.expr("coalesce(counts[hour], 0)"))
        .groupBy(add_seconds(start_ts, F.col("hour") * HOUR).alias("log_hour"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("rows"))).alias("actual"),
            F.expr("round(try_divide(sum(rows * weight), sum(weight)), 3)").alias(
                "forecast"
            ),
        )
        .fillna({"forecast": 0.0})
    )


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, day_start: datetime = utc("2025-06-08")
) -> DataFrame:
    """Forecast a day's hourly INFO volume from earlier stored logs, alongside the actual counts.

    Returns the day's 24 values of `log_hour`, each with the `actual` number of INFO rows and the
    `forecast`, which uses no data from the target day.
    """
    return forecast_day(read_table(spark, data_dir, "all_logs"), day_start)
