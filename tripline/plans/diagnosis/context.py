"""Find the log records that immediately precede a failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import messages as forms
from tripline.functions.levels import is_error
from tripline.operators.joins import salted_join
from tripline.operators.records import parse_messages, read_records
from tripline.operators.series import with_blockwise_windows
from tripline.operators.timeline import ARRIVAL_ORDER, Timeline
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize


def get_error_onset_context(messages: DataFrame, num_preceding: int = 3) -> DataFrame:
    """Return the records preceding each error that follows a non-error from the same producer."""
    messages = messages.dropna(subset="producer_id")
    entry = F.struct("msg_id", "log_level", "message", is_error().alias("is_error"))
    records = parse_messages(messages).select(
        "producer_id", *ARRIVAL_ORDER, entry.alias("entry")
    )
    return (
        Timeline(messages, ["producer_id"])
        .preceding(records, "entry", num_preceding)
        .where("entry.is_error AND NOT preceding[0].is_error")
        .select(
            "msg_id", "producer_id", F.posexplode("preceding").alias("index", "context")
        )
        .dropna(subset="context")
        .selectExpr(
            "msg_id",
            "index + 1 AS steps_back",
            "producer_id",
            "context.msg_id AS context_msg_id",
            "context.log_level AS context_level",
            "context.message AS context_message",
        )
    )


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three records each producer logged immediately before it started failing.

    Returns the first error's `msg_id` and `producer_id` and, for `steps_back` from 1 to 3, the
    preceding record's `context_msg_id`, `context_level` and `context_message`.
    """
    return get_error_onset_context(read_table(spark, data_dir, "log_topic"))


def attach_server_errors(records: DataFrame, lookback_seconds: int = 300) -> DataFrame:
    """As-of join each failed payment to the latest server error within `lookback_seconds`.

    The match depends only on the failure's timestamp in seconds, so it is computed on a series
    aggregated to one row per second and then joined back to the failures.
    """
    is_failure = F.col("order_id").isNotNull()
    events = materialize(
        records.dropna(subset="log_ts")
        .withColumn("order_id", F.when(forms.is_failed_payment(), forms.order_id()))
        .where(is_failure | (is_error() & (F.col("log_type") == "server_error")))
        .withColumn("message", F.when(~is_failure, F.col("message")))
        .select("msg_id", "order_id", "log_ts", "message")
    )
    per_second = events.groupBy("log_ts").agg(
        F.bool_or(is_failure).alias("has_failure"),
        F.max(F.when(~is_failure, F.struct("log_ts", "msg_id", "message"))).alias(
            "error"
        ),
    )
    gap_seconds = F.unix_seconds("log_ts") - F.unix_seconds("latest.log_ts")
    latest_errors = (
        with_blockwise_windows(
            per_second,
            "log_ts",
            lookback_seconds,
            lambda w: {"latest": F.max("error").over(w)},
        )
        .where(F.col("has_failure") & (gap_seconds <= lookback_seconds))
        .select(
            "log_ts",
            F.col("latest.msg_id").alias("error_msg_id"),
            F.col("latest.message").alias("error_message"),
            gap_seconds.alias("gap_seconds"),
        )
    )
    failures = events.where(is_failure).drop("message")
    return salted_join(failures, latest_errors, ["log_ts"], "left").select(
        *failures.columns, *latest_errors.columns[1:]
    )


def payment_failures_after_server_errors(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Match each failed payment in the topic to the latest server error in the prior five minutes.

    Returns the failure's `msg_id`, `order_id` and `log_ts`, plus the server error's `error_msg_id`,
    `error_message` and `gap_seconds`, which are null if there is no match.
    """
    return attach_server_errors(read_records(spark, data_dir))
