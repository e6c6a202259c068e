"""Daily pipeline: publish the day's events, ingest them, raise alerts and delete expired rows."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import utc
from tripline.operators.trailing import AlertRule
from tripline.plans.store.retention import expire, is_expired
from tripline.sources.datasets import stream_table
from tripline.sources.scratch import materialize, new_scratch_path
from tripline.sources.store import RETENTION, LogStore, load_store
from tripline.sources.table import Step
from tripline.sources.topics import read_topic
from tripline.streaming.monitor import TrailingMonitor
from tripline.streaming.ordering import ReorderBuffer
from tripline.streaming.publish import start_publishing
from tripline.streaming.runner import start, to_records

_log = logging.getLogger(__name__)


class DailyChain:
    """Runs four stages sequentially. Each resumes from its saved progress, so retries are safe.

    `base_dir` holds the stage checkpoints, the alerts and, unless `topic` specifies another
    location, the published messages.
    """

    def __init__(
        self,
        store: LogStore,
        base_dir: str,
        topic: str | None = None,
        rule: AlertRule = AlertRule(),
        retention: timedelta = RETENTION,
        retry_after_seconds: float = 60,
    ):
        self.store = store
        self.monitor = TrailingMonitor(store.spark, base_dir, rule)
        self._buffer = ReorderBuffer(store.spark, base_dir, self.monitor)
        self._home = base_dir
        self._topic = topic or f"{base_dir}/topic"
        self._retention = retention
        self._retry_after_seconds = retry_after_seconds

    def run(self, events: DataFrame, now: datetime) -> DataFrame:
        """Run the pipeline on an event stream and return reconciled row counts per log level."""
        store, alerts = self.store, self.monitor.alerts
        prior_log_dirs = set(store.folders())
        prior_alert_dirs = set(alerts.folders())
        self._attempt("publish", lambda: self._publish(events))
        self._attempt("ingest", self._ingest)
        self._attempt("alert", self._buffer.flush)
        report = materialize(
            _reconcile_row_counts(
                before=store.scan(prior_log_dirs),
                ingested=store.scan(set(store.folders()) - prior_log_dirs),
                alerts=alerts.scan(set(alerts.folders()) - prior_alert_dirs),
                cutoff=now - self._retention,
            )
        )
        self._attempt("expire", lambda: expire(store, now, self._retention))
        return report

    def _publish(self, events: DataFrame) -> None:
        start_publishing(
            events, self._topic, f"{self._home}/progress/publish"
        ).awaitTermination()

    def _ingest(self) -> None:
        """Parse each message once, store it and buffer the columns needed for alerting."""

        def store_and_buffer(records: DataFrame, step: Step) -> None:
            records = materialize(records)
            self.store.append(records, step)
            self._buffer.process(records, step)

        records = to_records(read_topic(self.store.spark, self._topic))
        start(
            records, store_and_buffer, f"{self._home}/progress/ingest"
        ).awaitTermination()

    def _attempt(self, stage: str, run_stage: Callable[[], None]) -> None:
        try:
            run_stage()
        except Exception:
            _log.exception(
                "stage %s failed; retrying in %s s", stage, self._retry_after_seconds
            )
            time.sleep(self._retry_after_seconds)
            run_stage()


def _reconcile_row_counts(
    before: DataFrame, ingested: DataFrame, alerts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Count existing, ingested, alerting, deleted and retained rows per `log_level` in one scan."""
    outcome = (
        F.when(is_expired(cutoff), "deleted").otherwise("rows_after").alias("fate")
    )
    tagged_rows = (
        before.select("log_level", F.lit("rows_before").alias("origin"), outcome)
        .union(ingested.select("log_level", F.lit("ingested"), outcome))
        .union(alerts.selectExpr("log_level", "'alerts'", "NULL"))
    )
    metrics = ("rows_before", "ingested", "alerts", "deleted", "rows_after")
    count_exprs = (
        F.expr(f"count_if('{name}' IN (origin, fate)) AS {name}") for name in metrics
    )
    return tagged_rows.groupBy("log_level").agg(*count_exprs)


def daily_run(
    spark: SparkSession, data_dir: str, now: datetime = utc("2025-06-13 00:30:00")
) -> DataFrame:
    """Run the daily pipeline on the application events against a preloaded log store.

    Returns reconciled counts per raw `log_level` value: `rows_before` plus `ingested` equals
    `deleted` plus `rows_after`. `alerts` counts the ingested records that triggered the
    trailing-window alert.
    """
    pipeline = DailyChain(load_store(spark, data_dir), new_scratch_path(spark))
    return pipeline.run(stream_table(spark, data_dir, "app_events"), now)
