"""Ingest the topic into the log store, batch alert, error feed and deduplicated message tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import ERROR, has_exact_level
from tripline.functions.lines import batch_alert_line, batch_status_line
from tripline.functions.times import timestamp_lit_from_micros
from tripline.functions.wire import may_be_error
from tripline.operators.records import parse_messages
from tripline.operators.series import get_time_range
from tripline.operators.trailing import AlertRule
from tripline.plans.store.retention import drop_expired_partitions
from tripline.sources.console import Console
from tripline.sources.datasets import LOG_SCHEMA, stream_table
from tripline.sources.scratch import materialize, new_scratch_path
from tripline.sources.store import LogStore
from tripline.sources.table import Partitioning, Step, Table, partition_by_date
from tripline.streaming.runner import (
    Processor,
    process_available,
    materialize_stream,
    stream_records,
)


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty log store, one row per message, even if late or malformed.

    Returns the stored `log_level`, `log_type`, `message` and `log_ts`. Text is stored unmodified.
    A payload that is not a single JSON object yields four nulls, so the row count always matches
    the topic's.
    """
    store = LogStore(spark, new_scratch_path(spark))
    process_available(stream_records(spark, data_dir), store.append)
    return store.logs()


def with_rolling_expiry(
    processor: Processor, store: LogStore, retention: timedelta
) -> Processor:
    """Wrap `processor` to drop expired date partitions after each micro-batch, by wall-clock time.

    Files that this stream itself wrote to those partitions are deleted to reclaim space.
    """

    def process_and_expire(records: DataFrame, step: Step) -> None:
        processor(records, step)
        drop_expired_partitions(store, datetime.now(timezone.utc), retention)

    return process_and_expire


def count_batches(records: DataFrame) -> DataFrame:
    """Compute `stored_rows` and `error_count` per `batch_id`, including batches without errors."""
    return records.groupBy("batch_id").agg(
        F.count("*").alias("stored_rows"),
        F.count_if(has_exact_level(ERROR)).alias("error_count"),
    )


def with_batch_lines(counts: DataFrame, rule: AlertRule) -> DataFrame:
    """Add each batch's `status_line`, and its `alert_line` if it reaches the threshold."""
    alert_line = F.when(rule.reached(), batch_alert_line())
    return counts.withColumns(
        {"status_line": batch_status_line(), "alert_line": alert_line}
    )


class BatchAlerts:
    """Tracks error counts per `batch_id`, summed across micro-batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: AlertRule = AlertRule(),
        console: Console | None = None,
    ):
        self._rule, self._console = rule, console
        schema = "batch_id bigint, stored_rows bigint, error_count bigint"
        partitioning = Partitioning("thousand", "string(batch_id div 1000)")
        self._counts = Table(spark, path, schema, partitioning)

    def process(self, records: DataFrame, step: Step) -> None:
        """Upsert a micro-batch's counts and show the running totals of the affected batches."""
        counts = count_batches(with_batch_id(records, step))
        self._counts.add_counts(counts, ["batch_id"], step)
        if self._console:
            stored_counts = self._counts.read(self._counts.labels_of(counts))
            totals = stored_counts.join(counts, "batch_id", "semi")
            lines = with_batch_lines(totals, self._rule).orderBy("batch_id")
            self._console.show(lines.select("status_line", "alert_line"))

    def read(self) -> DataFrame:
        """Return each batch with its counts, status line and alert line, if any."""
        return with_batch_lines(self._counts.read(), self._rule)


def with_batch_id(records: DataFrame, step: Step) -> DataFrame:
    """Default `batch_id` to the micro-batch number for sources without one, such as Kafka."""
    return records.fillna({"batch_id": step.number})


def store_and_alert(store: LogStore, alerts: BatchAlerts) -> Processor:
    """Build a processor that writes both outputs. Alerts count stored rows to avoid reparsing."""

    def process(records: DataFrame, step: Step) -> None:
        alerts.process(store.append(with_batch_id(records, step), step), step)

    return process


def ingest_with_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every record of the topic, and alert on each batch with at least ten ERROR records.

    Returns one row per `batch_id`, including batches below the threshold: `stored_rows`,
    `error_count` (exact matches on ERROR only), `status_line` and a nullable `alert_line`. Each
    batch is evaluated independently.
    """
    store = LogStore(spark, new_scratch_path(spark))
    alerts = BatchAlerts(spark, new_scratch_path(spark))
    process_available(stream_records(spark, data_dir), store_and_alert(store, alerts))
    return alerts.read()


def filter_error_records(messages: DataFrame) -> DataFrame:
    """Return parsed records whose level is exactly ERROR, with or without a timestamp."""
    records = parse_messages(messages.where(may_be_error(any_case=False)))
    return records.where(has_exact_level(ERROR)).select(
        "msg_id", "log_type", "message", "log_ts"
    )


def error_log_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's ERROR records into a separate table.

    The level must match exactly, as in the batch alert. Returns `msg_id`, `log_type`, `message`
    and a nullable `log_ts`.
    """
    return materialize_stream(
        filter_error_records(stream_table(spark, data_dir, "log_topic"))
    )


class FirstDeliveries(Table):
    """Deduplicates an at-least-once stream, regardless of delivery order.

    Duplicates share `arrived_at`, so a micro-batch is checked only against stored rows in its own
    time range. This avoids a watermark, which would let late duplicates through.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"msg_id bigint, arrived_at timestamp, {LOG_SCHEMA}"
        super().__init__(spark, path, schema, partition_by_date("arrived_at"))

    def process(self, records: DataFrame, step: Step) -> None:
        """Deduplicate a micro-batch and append the messages that are not already stored."""
        new_df = records.to(self.schema).distinct()
        if self.labels():
            new_df = materialize(new_df)
            start, end = get_time_range(new_df, "arrived_at")
            in_range = F.col("arrived_at").between(
                timestamp_lit_from_micros(start), timestamp_lit_from_micros(end)
            )
            new_df = new_df.join(
                self.read(self.labels_of(new_df)).where(in_range), "msg_id", "anti"
            )
        self.append(new_df, step)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages. Identical payloads with different IDs are all kept.

    Returns `msg_id`, `arrived_at` and the four log columns. Duplicates are detected no matter how
    late they are redelivered.
    """
    deduplicator = FirstDeliveries(spark, new_scratch_path(spark))
    process_available(
        stream_records(spark, data_dir, "log_redelivery"), deduplicator.process
    )
    return deduplicator.read()
