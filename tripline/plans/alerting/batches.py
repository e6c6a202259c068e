"""Batch alerting on a captured backlog, counting records whose level is exactly ERROR."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import ERROR, has_exact_level
from tripline.functions.wire import may_be_error
from tripline.operators.records import read_records
from tripline.operators.timeline import ARRIVAL_ORDER, Timeline
from tripline.operators.trailing import AlertRule
from tripline.sources.scratch import materialize


def evaluate_fixed_size_batches(
    records: DataFrame, batch_size: int, rule: AlertRule
) -> DataFrame:
    """Split records into batches of `batch_size` by arrival order and evaluate `rule` on each."""
    arrivals = materialize(
        records.select(*ARRIVAL_ORDER, has_exact_level(ERROR).alias("is_error"))
    )
    numbered = Timeline(arrivals).running_sums(
        arrivals.withColumn("place", F.lit(1)), ["place"]
    )
    return (
        numbered.groupBy(F.expr(f"(place - 1) div {batch_size:d}").alias("batch_no"))
        .agg(
            F.min_by("msg_id", "place").alias("first_msg_id"),
            F.count("*").alias("records"),
            F.count_if("is_error").alias("error_count"),
        )
        .withColumn("alert", rule.reached())
    )


def sized_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the batch alert for a consumer that reads the topic in batches of 50 records.

    Returns one row per `batch_no` (zero-based, in arrival order) with `first_msg_id`, `records`,
    `error_count` and an `alert` flag. The topic's original batch boundaries are ignored.
    """
    records = read_records(spark, data_dir, only=may_be_error(any_case=False))
    return evaluate_fixed_size_batches(records, 50, AlertRule())
