"""Log volume reports by day and by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import WARNING, has_level, is_error
from tripline.functions.messages import message_bytes
from tripline.functions.times import DAY, MINUTE, bucket_start, add_seconds, utc_date
from tripline.sources.datasets import read_table


def roll_up_volume(logs: DataFrame) -> DataFrame:
    """Roll up rows and bytes by date, type and level; `depth` is the number of grouping keys."""
    keys = ["log_date", "log_type", "log_level"]
    rollup_keys = [
        F.when(F.col("depth") > n, F.col(key)).alias(key) for n, key in enumerate(keys)
    ]
    zero_total = logs.sparkSession.sql("SELECT 0 AS depth, 0 AS rows, 0 AS bytes")
    # `rollup` would expand every input row into four and return no grand total for an empty table.
    return (
        logs.withColumn("log_date", utc_date("log_ts"))
        .groupBy(*keys)
        .agg(F.count("*").alias("rows"), F.sum(message_bytes()).alias("bytes"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(len(keys)))))
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("depth", *rollup_keys)
        .agg(F.sum("rows").alias("row_count"), F.sum("bytes").alias("message_bytes"))
    )


def log_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored volume by day, log type and level, with subtotals and a grand total.

    Returns `row_count` and `message_bytes` by `log_date`, `log_type` and `log_level`. `depth` is
    the number of grouping keys in use, which distinguishes a subtotal from a null key.
    """
    return roll_up_volume(read_table(spark, data_dir, "all_logs"))


def build_minute_series(logs: DataFrame) -> DataFrame:
    """Count rows, warnings and errors for each of the 1,440 minutes of every date with data."""
    counts = (
        logs.dropna(subset="log_ts")
        .groupBy(bucket_start("log_ts", MINUTE).alias("log_minute"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_level(WARNING)).alias("warnings"),
            F.count_if(is_error()).alias("errors"),
        )
    )
    # Collect each day's counts (at most 1,440) into a map to fill gaps without a second scan.
    second_of_day = F.pmod(F.unix_seconds("log_minute"), DAY)
    entry = F.struct(second_of_day, F.struct("row_count", "warnings", "errors"))
    return (
        counts.groupBy(bucket_start("log_minute", DAY).alias("day"))
        .agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))
        .withColumn(
            "second", F.explode(F.sequence(F.lit(0), F.lit(DAY - 1), F.lit(MINUTE)))
        )
        .withColumn("found", F.try_element_at("counts", "second"))
        .select(add_seconds("day", F.col("second")).alias("log_minute"), "found.*")
        .withColumn("error_share", F.col("errors") / F.col("row_count"))
        .fillna(0, ["row_count", "warnings", "errors"])
    )


def error_rate_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled, per-minute time series of volume, warnings and errors for dashboards.

    Returns one row per `log_minute` of every date with data, with `row_count`, `warnings`,
    `errors` and `error_share`. `error_share` is null for minutes with no rows.
    """
    return build_minute_series(read_table(spark, data_dir, "all_logs"))
