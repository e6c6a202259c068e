"""Payment reports by hour and by order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import HOUR, bucket_start
from tripline.plans.shop.fields import payments
from tripline.sources.datasets import read_table


def summarize_payments(logs: DataFrame) -> DataFrame:
    """Aggregate successes, failures, amount paid and the most common failure reason per hour."""
    is_paid = F.col("reason").isNull()
    attempts = F.col("attempts")
    failure_count = F.sum(F.when(is_paid, 0).otherwise(attempts))
    top_failure = F.min(F.when(~is_paid, F.struct(-attempts, "reason")))
    return (
        payments(logs)
        .groupBy(bucket_start("log_ts", HOUR).alias("log_hour"), "reason")
        .agg(F.count("*").alias("attempts"), F.sum("amount").alias("amount"))
        .groupBy("log_hour")
        .agg(
            (F.sum(attempts) - failure_count).alias("paid"),
            failure_count.alias("failed"),
            F.coalesce(F.sum("amount"), F.lit(0))
            .cast("decimal(22,2)")
            .alias("paid_amount"),
            (failure_count / F.sum(attempts)).alias("failure_rate"),
            top_failure["reason"].alias("top_reason"),
        )
    )


def payments_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly payment report from the stored logs.

    Returns one row per `log_hour` (null for rows without a timestamp) with counts of `paid` and
    `failed` attempts, `paid_amount`, `failure_rate` and the most common failure (`top_reason`).
    """
    return summarize_payments(read_table(spark, data_dir, "all_logs"))


def summarize_order_outcomes(logs: DataFrame) -> DataFrame:
    """Count each order's attempts and classify it as unpaid, paid twice, recovered or paid."""
    is_paid = F.col("is_paid")
    log_ts = F.col("log_ts")
    paid_at = F.min(F.when(is_paid, log_ts))
    outcome = (
        F.when(paid_at.isNull(), "unpaid")
        .when(F.max(F.when(is_paid, log_ts)) > paid_at, "paid_twice")
        .when(F.min(F.when(~is_paid, log_ts)) <= paid_at, "recovered")
        .otherwise("paid")
    )
    return (
        payments(logs.dropna(subset="log_ts"))
        .groupBy("order_id")
        .agg(
            F.count_if(~is_paid).alias("failures"),
            F.count_if(is_paid).alias("successes"),
            F.min(log_ts).alias("first_ts"),
            paid_at.alias("paid_at"),
            outcome.alias("outcome"),
        )
    )


def order_payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment outcome of each order in the stored logs.

    Returns one row per `order_id` with `failures`, `successes`, `first_ts`, `paid_at` and
    `outcome`: unpaid, paid_twice, recovered (paid after a failure) or paid. Successes with the same
    timestamp are treated as one payment when determining the outcome.
    """
    return summarize_order_outcomes(read_table(spark, data_dir, "all_logs"))
