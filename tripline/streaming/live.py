"""Batch and trailing alerts on a live stream, using processing time, not broker arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.operators.trailing import AlertRule
from tripline.sources.console import Console
from tripline.sources.scratch import materialize
from tripline.sources.table import Step
from tripline.streaming.ingest import BatchAlerts
from tripline.streaming.monitor import TrailingMonitor
from tripline.streaming.runner import start


class LiveMonitor:
    """Evaluates the batch alert per micro-batch, and the trailing alert as of its trigger time.

    A backlog of old errors raises no trailing alert, as they are outside the window at that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: AlertRule = AlertRule(),
        console: Console | None = None,
    ):
        self.batches = BatchAlerts(spark, f"{path}/batches", rule, console)
        self.trailing = TrailingMonitor(spark, path, rule, console)

    def start(
        self,
        records: DataFrame,
        checkpoint_path: str,
        trigger_seconds: float | None = 1.0,
    ) -> StreamingQuery:
        """Start the streaming query. Spark checkpoints each trigger time, so retries reuse it."""
        timestamped = records.select(
            "msg_id",
            F.current_timestamp().alias("arrived_at"),
            F.lit(None).cast("long").alias("batch_id"),
            "log_level",
            "log_ts",
        )
        return start(timestamped, self._process, checkpoint_path, trigger_seconds)

    def _process(self, records: DataFrame, step: Step) -> None:
        records = materialize(records)
        self.batches.process(records, step)
        self.trailing.process(records, step)

    def read(self) -> DataFrame:
        """Return every alert with its `kind` and the batch or message that raised it."""
        batch = (
            self.batches.read()
            .dropna(subset="alert_line")
            .withColumn("kind", F.lit("batch"))
        )
        trailing = self.trailing.read().withColumn("kind", F.lit("trailing"))
        return batch.unionByName(trailing, allowMissingColumns=True).select(
            "kind", "batch_id", "msg_id", "error_count", "alert_line"
        )
