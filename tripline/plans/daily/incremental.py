"""Incremental runs over a captured topic, each resuming where the previous run stopped."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import (
    epoch_micros,
    from_epoch_micros,
    timestamp_lit,
    utc,
    utc_date,
)
from tripline.operators.timeline import ARRIVAL_ORDER
from tripline.operators.trailing import AlertRule
from tripline.plans.store.retention import expire, is_expired
from tripline.sources.datasets import read_table
from tripline.sources.scratch import (
    materialize_with_count,
    new_scratch_path,
    scratch_scope,
)
from tripline.sources.store import RETENTION, LogStore, load_store
from tripline.sources.table import Step, Table
from tripline.streaming.monitor import TrailingMonitor
from tripline.streaming.runner import to_records

_WRITER = "run"
_RUN_SCHEMA = "run_at timestamp, ingested bigint, alerts bigint, deleted bigint, rows_after bigint"


class IncrementalRuns:
    """Ingests messages received since the previous run, raises alerts and applies retention.

    The run timestamp is the step number, so rerunning a complete or partial run is idempotent.
    `base_dir` holds the alerts, the error window state and the `runs` table (one row per run).
    """

    def __init__(
        self,
        store: LogStore,
        base_dir: str,
        rule: AlertRule = AlertRule(),
        retention: timedelta = RETENTION,
    ):
        self.store = store
        self.monitor = TrailingMonitor(store.spark, base_dir, rule)
        self.runs = Table(store.spark, f"{base_dir}/runs", _RUN_SCHEMA)
        self._retention = retention

    def run(self, messages: DataFrame, run_at: datetime) -> None:
        """Process messages that arrived before `run_at` and were not read by an earlier run.

        `messages` must be complete up to `run_at`, because the next run starts there.
        """
        if (last_started := self.store.last_step(_WRITER)) is not None:
            self._complete(messages, last_started)
        self._complete(messages, epoch_micros(run_at))

    def catch_up(self, messages: DataFrame) -> None:
        """Backfill one run per UTC arrival date, using the following midnight as the run time."""
        days = messages.select(utc_date("arrived_at")).distinct().collect()
        for (day,) in sorted(days):
            self.run(messages, utc(day.isoformat()) + timedelta(days=1))

    def _complete(self, messages: DataFrame, run_micros: int) -> None:
        step = Step(_WRITER, run_micros)
        completion_step = Step("run_finished", run_micros)
        if self.store.has(completion_step):
            return
        run_at = from_epoch_micros(run_micros)
        last_completed = self.store.last_step(completion_step.writer)
        watermark = (
            None if last_completed is None else from_epoch_micros(last_completed)
        )
        is_new = F.col("arrived_at") < timestamp_lit(run_at)
        if watermark:
            is_new &= F.col("arrived_at") >= timestamp_lit(watermark)
        with scratch_scope(self.store.spark):
            new_records = to_records(messages.where(is_new))
            records, ingested_count = materialize_with_count(
                new_records.select(*ARRIVAL_ORDER, *self.store.schema.names)
            )
            self.store.append(records, step)
            self.monitor.process(records, step)
        alerts = self.monitor.alerts
        expired = is_expired(run_at - self._retention)
        new_alerts = alerts.read(watermark and alerts.days_from(watermark)).where(
            is_new
        )
        metrics = {
            "run_at": timestamp_lit(run_at),
            "ingested": F.lit(ingested_count),
            "alerts": new_alerts.agg(F.count("*")).scalar(),
        }
        # This scans one column, over only the rows the last run retained and this run added.
        counts = F.count_if(expired).alias("deleted"), F.count_if(~expired).alias(
            "rows_after"
        )
        self.runs.append(self.store.read().agg(*counts).withColumns(metrics), step)
        expire(self.store, run_at, self._retention, completion_step)


def daily_runs_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic in daily increments against a preloaded log store and report each run.

    Returns `run_at` (the run's scheduled midnight) with counts of records `ingested`, `alerts`
    raised, rows `deleted` and `rows_after`. The error window state carries over between runs.
    """
    runner = IncrementalRuns(load_store(spark, data_dir), new_scratch_path(spark))
    runner.catch_up(read_table(spark, data_dir, "log_topic"))
    return runner.runs.read()
