"""Streaming trailing-window error alerts: global, per producer, and as state transitions.

Spark's keyed state would route every record of the global alert through a single key and task.
Instead, each micro-batch runs the parallel batch operator, seeded with the unexpired errors from
earlier micro-batches. An upstream `ReorderBuffer` delivers the micro-batches in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.lines import window_alert_line, window_status_line
from tripline.functions.times import MICROS_PER_SECOND, timestamp_lit_from_micros
from tripline.operators.joins import rows_per_task
from tripline.operators.records import parse_messages
from tripline.operators.timeline import ARRIVAL_ORDER, Timeline
from tripline.operators.trailing import (
    AlertRule,
    count_unexpired,
    count_pending_expiries,
    with_expiry,
)
from tripline.sources.alert_log import AlertLog
from tripline.sources.console import Console
from tripline.sources.datasets import SCHEMAS, stream_files
from tripline.sources.scratch import (
    materialize_with_metrics,
    new_scratch_path,
    time_statistics,
)
from tripline.sources.state import StateStore
from tripline.sources.table import Step, Table, partition_by_date
from tripline.streaming.ordering import ReadOrderBuffer, process_available_in_order
from tripline.streaming.runner import process_available, stream_records

FIRING, RESOLVED = "firing", "resolved"

_LEVEL_AND_TIME = "log_level string, log_ts timestamp"


class Evaluation(NamedTuple):
    """A micro-batch's timestamped records, ordering, trailing counts and latest arrival time."""

    arrivals: DataFrame
    timeline: Timeline
    counts: DataFrame
    last_micros: int | None


class ErrorWindow(StateStore):
    """Stores unexpired error counts, with one row per key and expiry second.

    Monitors advance this state last, so a retried micro-batch sees the same window.
    """

    def __init__(
        self, spark: SparkSession, path: str, seconds: int, keys: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self._seconds, self._keys = seconds, keys

    def evaluate(
        self, records: DataFrame, extra_columns: Sequence[str] = ()
    ) -> Evaluation:
        """Compute `error_count` for each timestamped record, retaining `extra_columns`."""
        arrival_micros = F.unix_micros("arrived_at")
        with time_statistics(records.sparkSession):
            arrivals, (row_count, first_micros, last_micros) = materialize_with_metrics(
                with_expiry(records, self._seconds, [*self._keys, *extra_columns]),
                F.count("*"),
                F.min(arrival_micros),
                F.max(arrival_micros),
            )
        if (
            row_count
            and (lag := self.notes().get("clock", first_micros) - first_micros) > 0
        ):
            raise ValueError(
                f"records are {lag / MICROS_PER_SECOND:g} s out of order: use a ReorderBuffer"
            )
        slices = 1 if row_count <= rows_per_task(records.sparkSession) else None
        timeline = Timeline(arrivals, self._keys, slices=slices, size=row_count)
        counts = count_unexpired(arrivals, timeline, carried=self.rows())
        return Evaluation(arrivals, timeline, counts, last_micros)

    def advance(self, batch: Evaluation, step: Step, **metadata: object) -> None:
        """Add the micro-batch's errors, and evict those that expired before its latest arrival."""
        if batch.last_micros is None:
            return
        is_active = F.col("expires_at") >= timestamp_lit_from_micros(batch.last_micros)
        state = self.rows()
        errors = count_pending_expiries(batch.arrivals.where(is_active), self._keys)
        updated_state = (
            (errors if state is None else errors.unionByName(state.where(is_active)))
            .groupBy(*self._keys, "expires_at")
            .agg(F.sum("error_count").alias("error_count"))
        )
        self.save(step, updated_state, clock=batch.last_micros, **metadata)


class TrailingMonitor:
    """Alerts on every record, of any level, while the window's error count meets the threshold.

    Its directory contains the `alerts` table, the `alert_log` text files and the `window` state.
    """

    columns = _LEVEL_AND_TIME

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: AlertRule = AlertRule(),
        console: Console | None = None,
    ):
        schema = (
            "msg_id bigint, topic_partition bigint, arrived_at timestamp, log_level string, "
            "error_count bigint"
        )
        self.alerts = Table(
            spark, f"{path}/alerts", schema, partition_by_date("arrived_at")
        )
        self.alert_log = AlertLog(spark, f"{path}/alert_log")
        self._window = ErrorWindow(spark, f"{path}/window", rule.window_seconds)
        self._line = window_alert_line(rule.window_seconds, "arrived_at").alias(
            "alert_line"
        )
        self._rule, self._console = rule, console

    def process(self, records: DataFrame, step: Step) -> None:
        """Evaluate a micro-batch and write its alerts."""
        if self._window.has(step):
            return
        extra_columns = [
            col for col in ("topic_partition", "log_level") if col in records.columns
        ]
        batch = self._window.evaluate(records, extra_columns)
        alerts = self.alerts.append(batch.counts.where(self._rule.reached()), step)
        if alerts.inputFiles():
            self.alert_log.append(alerts.select(self._line), step)
        if self._console:
            alert_line = F.when(self._rule.reached(), self._line)
            status_line = window_status_line(self._rule.window_seconds)
            self._console.show(
                batch.counts.orderBy(*ARRIVAL_ORDER).select(alert_line, status_line)
            )
        self._window.advance(batch, step)

    def read(self) -> DataFrame:
        """Return all alerts so far, each with its alert log line."""
        return self.alerts.read().select(
            "msg_id", "arrived_at", "error_count", self._line
        )


def trailing_alert_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic; alert on each record while the last five minutes have at least ten errors.

    Returns `msg_id`, `arrived_at`, `error_count` and `alert_line` for each alerting record,
    regardless of its level; the same lines are written to the alert log. There is no cooldown.
    Records without a valid timestamp are skipped.
    """
    monitor = TrailingMonitor(spark, new_scratch_path(spark))
    process_available_in_order(stream_records(spark, data_dir), monitor)
    return monitor.read()


def lagging_partition_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trailing alert on the topic in consumer read order, with uneven partition lag.

    A message is late if it is read after one that arrived over two minutes later. Late messages are
    stored separately and neither count nor alert. All others are evaluated in arrival order.
    Returns `msg_id`, `topic_partition`, `arrived_at`, `outcome` (`late` or `alert`) and, for
    alerts, `error_count`.
    """
    monitor = TrailingMonitor(spark, new_scratch_path(spark))
    buffer = ReadOrderBuffer(spark, new_scratch_path(spark), monitor)
    # The table's files may not be in read order, so load them as a single micro-batch.
    reads = stream_files(
        spark, f"{data_dir}/log_reads.parquet", SCHEMAS["log_reads"], whole=True
    )
    process_available(parse_messages(reads), buffer.process)
    buffer.flush()
    message_columns = ["msg_id", "topic_partition", "arrived_at"]
    alerts = monitor.alerts.read().selectExpr(
        *message_columns, "'alert' AS outcome", "error_count"
    )
    return alerts.union(
        buffer.late.read().selectExpr(*message_columns, "'late'", "NULL")
    )


class ProducerMonitor:
    """Evaluates the trailing alert per producer, so each alert identifies the failing instance."""

    columns = f"producer_id bigint, {_LEVEL_AND_TIME}"

    def __init__(self, spark: SparkSession, path: str, rule: AlertRule = AlertRule()):
        schema = "msg_id bigint, producer_id bigint, arrived_at timestamp, error_count bigint"
        self.alerts = Table(
            spark, f"{path}/alerts", schema, partition_by_date("arrived_at")
        )
        self._window = ErrorWindow(
            spark, f"{path}/window", rule.window_seconds, ["producer_id"]
        )
        self._rule = rule

    def process(self, records: DataFrame, step: Step) -> None:
        """Evaluate a micro-batch and write its alerts. Records without a producer are skipped."""
        if not self._window.has(step):
            batch = self._window.evaluate(records.dropna(subset="producer_id"))
            self.alerts.append(batch.counts.where(self._rule.reached()), step)
            self._window.advance(batch, step)

    def read(self) -> DataFrame:
        """Return all alerts so far."""
        return self.alerts.read()


def stream_producer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and evaluate the trailing alert per producer.

    Returns `msg_id`, `producer_id`, `arrived_at` and `error_count` for each record whose producer
    has at least ten errors in the last five minutes.
    """
    monitor = ProducerMonitor(spark, new_scratch_path(spark))
    process_available_in_order(stream_records(spark, data_dir), monitor)
    return monitor.read()


class TransitionMonitor:
    """Notifies when the trailing alert starts firing, and when it drops below `resolve_below`.

    Counts between the two thresholds leave the state unchanged. This hysteresis prevents flapping.
    """

    columns = _LEVEL_AND_TIME

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: AlertRule = AlertRule(),
        resolve_below: int = 5,
    ):
        if resolve_below > rule.threshold:
            raise ValueError(
                f"cannot resolve below {resolve_below} but fire at {rule.threshold}"
            )
        schema = (
            "msg_id bigint, arrived_at timestamp, error_count bigint, new_state string"
        )
        self.notifications = Table(
            spark, f"{path}/notifications", schema, partition_by_date("arrived_at")
        )
        self._window = ErrorWindow(spark, f"{path}/window", rule.window_seconds)
        self._rule = rule
        self._resolve_below = resolve_below

    def process(self, records: DataFrame, step: Step) -> None:
        """Evaluate a micro-batch and write the records that cause a state transition."""
        if self._window.has(step):
            return
        was_firing = self._window.notes().get(FIRING, False)
        batch = self._window.evaluate(records)
        candidates = batch.counts.withColumn("fires", self._rule.reached()).where(
            F.col("fires") | (F.col("error_count") < self._resolve_below)
        )
        transitions = (
            batch.timeline.preceding(candidates, "fires")
            .where(
                F.col("fires") != F.coalesce(F.get("preceding", 0), F.lit(was_firing))
            )
            .withColumn("new_state", F.when(F.col("fires"), FIRING).otherwise(RESOLVED))
        )
        state_changed = self.notifications.append(transitions, step).count() % 2 == 1
        self._window.advance(batch, step, firing=was_firing != state_changed)

    def read(self) -> DataFrame:
        """Return all state transitions so far."""
        return self.notifications.read()


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic; notify only when the trailing alert starts firing or resolves.

    The alert fires at ten errors and resolves below five. Returns `msg_id`, `arrived_at`,
    `error_count` and `new_state` for each record that causes a transition.
    """
    monitor = TransitionMonitor(spark, new_scratch_path(spark))
    process_available_in_order(stream_records(spark, data_dir), monitor)
    return monitor.read()
