"""Timeout-based alerts: unrecovered payments, completed error bursts and silent producers.

These jobs do not depend on the order in which records are read. Each stores the state that a late
record could still change, partitioned by date, and a micro-batch updates the affected partitions.
This corrects any alert invalidated by a lagging topic partition. Old date partitions can be
expired like those of any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.functions import messages as forms
from tripline.functions.levels import is_error
from tripline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    timestamp_lit_from_micros,
    bucket_number,
    from_epoch_micros,
    micros_between,
    add_seconds,
)
from tripline.functions.wire import may_be_error, may_be_payment
from tripline.operators.joins import salted_join
from tripline.operators.sessions import to_spans, with_session_start
from tripline.sources.datasets import stream_table
from tripline.sources.scratch import materialize_with_metrics, new_scratch_path
from tripline.sources.state import StateStore
from tripline.sources.table import UNTIMED, Step, Table, partition_by_date
from tripline.streaming.runner import process_available, stream_records


def find_unrecovered_failures(
    failures: DataFrame, payments: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Return failures with no payment for the same order in the next `timeout_seconds`, inclusive.

    Time buckets are as wide as the timeout, so only two payments need checking per order and
    bucket: the last in that bucket and the first in the next. This avoids a many-to-many join.
    """
    spans = to_spans(payments, ["order_id"], "arrived_at", timeout_seconds)
    is_same_bucket = F.col("bucket") == F.col("paid_in")
    payment_bounds = (
        spans.withColumnRenamed("bucket", "paid_in")
        .withColumn("bucket", F.explode(F.array("paid_in", F.col("paid_in") - 1)))
        .groupBy("order_id", "bucket")
        .agg(
            F.max(F.when(is_same_bucket, F.col("last_at"))).alias("last_here"),
            F.min(F.when(~is_same_bucket, F.col("first_at"))).alias("first_next"),
        )
    )
    is_recovered = (F.col("last_here") >= F.col("arrived_at")) | (
        F.col("first_next") <= add_seconds("arrived_at", timeout_seconds)
    )
    bucketed_failures = failures.withColumn(
        "bucket", bucket_number("arrived_at", timeout_seconds)
    )
    return (
        salted_join(bucketed_failures, payment_bounds, ["order_id", "bucket"], "left")
        .where(~F.coalesce(is_recovered, F.lit(False)))
        .select(*failures.columns)
    )


class PaymentWatch:
    """Stores payment `attempts`, and `alerts` for failures not recovered within the timeout."""

    def __init__(self, spark: SparkSession, path: str, timeout_seconds: int = 900):
        # Successful attempts have a null `reason`.
        schema = "msg_id bigint, order_id bigint, arrived_at timestamp, reason string"
        self.attempts = Table(
            spark, f"{path}/attempts", schema, partition_by_date("arrived_at")
        )
        self.alerts = Table(
            spark, f"{path}/alerts", schema, partition_by_date("arrived_at")
        )
        self._clock = StateStore(spark, f"{path}/clock")
        self._wait_seconds = timeout_seconds

    def process(self, records: DataFrame, step: Step) -> None:
        """Append a micro-batch's attempts and recompute alerts for the affected date partitions."""
        if self._clock.has(step):
            return
        arrival_us = F.unix_micros("arrived_at")
        is_attempt = F.isnotnull("order_id")
        arrivals, (first_attempt_us, last_arrival_us) = materialize_with_metrics(
            records.select(
                "msg_id",
                F.when(
                    forms.is_paid() | forms.is_failed_payment(), forms.order_id()
                ).alias("order_id"),
                "arrived_at",
                F.when(
                    forms.starts_like(forms.PAYMENT_FAILURE_TEMPLATE), forms.reason()
                ).alias("reason"),
            ),
            F.min(F.when(is_attempt, arrival_us)),
            F.max(arrival_us),
        )
        if first_attempt_us is not None:
            self.attempts.append(arrivals.where(is_attempt), step)
            affected_dates = self.attempts.days_from(
                from_epoch_micros(
                    first_attempt_us - self._wait_seconds * MICROS_PER_SECOND
                )
            )
            attempts = self.attempts.read(affected_dates)
            failures = attempts.dropna(subset="reason")
            payments = attempts.where("reason IS NULL")
            alerts = find_unrecovered_failures(failures, payments, self._wait_seconds)
            self.alerts.swap(self.alerts.folders(affected_dates), alerts, step)
        if last_arrival_us is not None:
            self._clock.save(
                step,
                micros=max(
                    last_arrival_us, self._clock.notes().get("micros", last_arrival_us)
                ),
            )

    def read(self, include_waiting: bool = True) -> DataFrame:
        """Return timed-out failures, plus those still pending if `include_waiting` is true."""
        latest_arrival = timestamp_lit_from_micros(self._clock.notes().get("micros"))
        is_overdue = add_seconds("arrived_at", self._wait_seconds) < latest_arrival
        return self.alerts.read().where(F.lit(include_waiting) | is_overdue)


def stream_unrecovered_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and report failed payments that are not recovered within fifteen minutes.

    Returns each failure's `msg_id`, `order_id`, `arrived_at` and `reason`. Includes unrecovered
    failures that have not yet timed out at the end of the input.
    """
    monitor = PaymentWatch(spark, new_scratch_path(spark))
    process_available(
        stream_records(spark, data_dir, only=may_be_payment()), monitor.process
    )
    return monitor.read()


class ErrorBursts:
    """Sessionizes each producer's errors into bursts separated by gaps longer than `gap_seconds`.

    Bursts below `min_errors` are also stored, since late errors may merge them into a larger one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = 300,
        min_errors: int = 10,
    ):
        schema = "producer_id bigint, started_at timestamp, ended_at timestamp, errors bigint"
        self.table = Table(spark, path, schema, partition_by_date("ended_at"))
        self._gap_seconds = gap_seconds
        self._min_errors = min_errors

    def process(self, records: DataFrame, step: Step) -> None:
        """Merge a micro-batch's errors with the stored bursts that they could extend."""
        if self.table.has(step):
            return
        keys = ["producer_id"]
        error_count = F.count("*").alias("errors")
        errors = records.where(is_error()).dropna(subset=keys)
        spans, (first_error_us,) = materialize_with_metrics(
            to_spans(errors, keys, "arrived_at", self._gap_seconds, error_count).drop(
                "bucket"
            ),
            F.min(F.unix_micros("first_at")),
        )

        def merge_bursts(existing: DataFrame) -> DataFrame:
            return (
                with_session_start(spans.union(existing), keys, self._gap_seconds)
                .groupBy("producer_id", "started_at")
                .agg(
                    F.max("last_at").alias("ended_at"), F.sum("errors").alias("errors")
                )
            )

        if first_error_us is not None:
            lookback_start = from_epoch_micros(
                first_error_us - self._gap_seconds * MICROS_PER_SECOND
            )
            self.table.rewrite(merge_bursts, self.table.days_from(lookback_start), step)

    def read(self) -> DataFrame:
        """Return bursts with at least `min_errors` errors, including those still open."""
        return self.table.read().where(F.col("errors") >= self._min_errors)


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and report each producer's bursts of at least ten errors.

    A burst ends after more than five minutes without an error. Returns `producer_id`, `started_at`,
    `ended_at` and `errors` for each burst, including those still open.
    """
    bursts = ErrorBursts(spark, new_scratch_path(spark))
    process_available(
        stream_records(spark, data_dir, only=may_be_error()), bursts.process
    )
    return bursts.read()


def split_silences(
    silences: DataFrame, spans: DataFrame, longer_than_seconds: int
) -> DataFrame:
    """Split each producer's `silences` around new message `spans`.

    Keeps the intervals that exceed `longer_than_seconds` or are open-ended. Uses a sweep line in
    reverse time order: each active interval (a span, or the period between two silences) adds +1 on
    entry and -1 on exit. The producer is silent wherever the running sum is 0.
    """
    boundaries = (
        spans.selectExpr(
            "producer_id", "stack(2, last_at, 1, first_at, -1) AS (at, change)"
        )
        .union(
            silences.selectExpr(
                "producer_id", "stack(2, silent_from, 1, resumed_at, -1)"
            )
        )
        .dropna(subset="at")
    )
    desc_window = Window.partitionBy("producer_id").orderBy(
        F.desc("at"), F.desc("change")
    )
    cumulative_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_short = (
        micros_between("silent_from", "resumed_at")
        <= longer_than_seconds * MICROS_PER_SECOND
    )
    ended_silences = (
        boundaries.withColumn("silent_from", F.lead("at").over(desc_window))
        .withColumn("sending", F.sum("change").over(cumulative_window))
        .where("sending = 0")
        .select("producer_id", "silent_from", F.col("at").alias("resumed_at"))
        .where(F.isnull("silent_from") | ~is_short)
    )
    ongoing_silences = boundaries.groupBy("producer_id").agg(
        F.max("at").alias("silent_from")
    )
    return ended_silences.unionByName(ongoing_silences, allowMissingColumns=True)


class SilenceWatch:
    """Detects producers that are silent for more than `longer_than_seconds` while others are active.

    In addition to long silences, the table stores two open-ended intervals per producer, each with
    a null bound: one before its first message and one after its last. A message can therefore only
    split an existing silence, regardless of when it is read.
    """

    def __init__(self, spark: SparkSession, path: str, longer_than_seconds: int = HOUR):
        schema = "producer_id bigint, silent_from timestamp, resumed_at timestamp"
        self.table = Table(spark, path, schema, partition_by_date("resumed_at"))
        self._seconds = longer_than_seconds

    def process(self, messages: DataFrame, step: Step) -> None:
        """Split the stored silences around a micro-batch's messages. Payloads are not required."""
        if self.table.has(step):
            return
        spans, (first_arrival_us,) = materialize_with_metrics(
            to_spans(messages, ["producer_id"], "arrived_at", self._seconds),
            F.min(F.unix_micros("first_at")),
        )
        if first_arrival_us is not None:
            partitions = [
                *self.table.days_from(from_epoch_micros(first_arrival_us)),
                UNTIMED,
            ]
            self.table.rewrite(
                lambda existing: split_silences(existing, spans, self._seconds),
                partitions,
                step,
            )

    def read(self) -> DataFrame:
        """Return silences longer than the threshold. Ongoing silences have a null `resumed_at`."""
        latest_arrival = self.table.read([UNTIMED]).agg(F.max("silent_from")).scalar()
        duration_us = micros_between(
            "silent_from", F.coalesce("resumed_at", latest_arrival)
        )
        silences = (
            self.table.read()
            .dropna(subset="producer_id")
            .withColumn("silence_us", duration_us)
        )
        return silences.where(F.col("silence_us") > self._seconds * MICROS_PER_SECOND)


def stream_producer_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and report a producer as soon as it has been silent for more than an hour.

    The schema and final rows match those of `producer_silences`.
    """
    monitor = SilenceWatch(spark, new_scratch_path(spark))
    heartbeats = stream_table(spark, data_dir, "log_topic").select(
        "producer_id", "arrived_at"
    )
    process_available(heartbeats, monitor.process)
    return monitor.read()
