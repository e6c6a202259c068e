"""Anomaly scoring of new logs based on historical message template frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.messages import template
from tripline.functions.times import bucket_start
from tripline.operators.records import read_records
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize


def score_surprise(
    history: DataFrame, records: DataFrame, window_seconds: int = 300
) -> DataFrame:
    """Compute the mean negative log-probability of message templates in each arrival window.

    Probabilities use Laplace (add-one) smoothing, with all unseen templates treated as one category.
    """
    template_col = template().alias("template")
    historical_counts = materialize(
        history.dropna(subset="message")
        .groupBy(template_col)
        .agg(F.count("*").alias("seen"))
    )
    smoothed_total = (
        historical_counts.agg(F.sum(F.col("seen") + 1)).first()[0] or 0
    ) + 1
    count = F.col("count")
    seen_count = F.coalesce("seen", F.lit(0))
    return (
        records.dropna(subset="message")
        .groupBy(
            bucket_start("arrived_at", window_seconds).alias("window_start"),
            template_col,
        )
        .count()
        .join(historical_counts, "template", "left")
        .groupBy("window_start")
        .agg(
            F.sum(count).alias("messages"),
            F.sum(F.when(seen_count == 0, count).otherwise(0)).alias("unseen"),
            (
                F.sum(count * F.log(smoothed_total / (seen_count + 1))) / F.sum(count)
            ).alias("surprise"),
        )
    )


def window_surprise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each five-minute window of the topic against the stored logs.

    Returns each `window_start` with its number of `messages`, the number whose template is `unseen`
    in the stored logs, and the `surprise` score, which is higher for rarer templates.
    """
    return score_surprise(
        read_table(spark, data_dir, "all_logs"), read_records(spark, data_dir)
    )
