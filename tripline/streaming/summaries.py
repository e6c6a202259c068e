"""Event-time counts, updated incrementally from the stream.

No watermark is set on `log_ts`, because a single far-future timestamp would advance it and cause
all other records to be dropped. Instead, each micro-batch is aggregated separately and merged into
the affected date partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import is_error
from tripline.functions.times import HOUR, bucket_start, add_seconds
from tripline.sources.datasets import LOG_SCHEMA, read_table
from tripline.sources.scratch import materialize, new_scratch_path
from tripline.sources.table import Step, Table, partition_by_date
from tripline.streaming.runner import process_available, stream_records


class WindowCounts:
    """Record and error counts per tumbling window and log type.

    Records that are late or have no event time are quarantined in the `set_aside` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = 300,
        max_lateness_seconds: int = 300,
    ):
        schema = (
            "window_start timestamp, log_type string, records bigint, errors bigint"
        )
        self.counts = Table(
            spark, f"{path}/counts", schema, partition_by_date("window_start")
        )
        self.set_aside = Table(
            spark,
            f"{path}/set_aside",
            f"msg_id bigint, arrived_at timestamp, {LOG_SCHEMA}",
        )
        self._window_seconds = window_seconds
        self._late_seconds = max_lateness_seconds

    def process(self, records: DataFrame, step: Step) -> None:
        """Aggregate a micro-batch. Lateness is measured against each record's own arrival time."""
        is_on_time = F.col("log_ts") >= add_seconds("arrived_at", -self._late_seconds)
        window_start = F.when(is_on_time, bucket_start("log_ts", self._window_seconds))
        late_record = F.when(
            window_start.isNull(), F.struct(*self.set_aside.schema.names)
        )
        # Materialize once for both tables. Only quarantined records retain the full row.
        columns = {
            "window_start": window_start,
            "is_error": is_error(),
            "late": late_record,
        }
        classified = materialize(
            records.withColumns(columns).select("log_type", *columns)
        )
        self.set_aside.append(classified.dropna(subset="late").select("late.*"), step)
        counts = (
            classified.dropna(subset="window_start")
            .groupBy("window_start", "log_type")
            .agg(F.count("*").alias("records"), F.count_if("is_error").alias("errors"))
        )
        self.counts.add_counts(counts, ["window_start", "log_type"], step)

    def read(self) -> DataFrame:
        """Return the counts so far, including open windows."""
        return self.counts.read()


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into five-minute counts per log type, quarantining late records.

    Returns `window_start`, `log_type`, `records` and `errors`. Windows use event time. A record is
    late if it arrives more than five minutes after its event time.
    """
    window_counts = WindowCounts(spark, new_scratch_path(spark))
    process_available(stream_records(spark, data_dir), window_counts.process)
    return window_counts.read()


class HourlySummary(Table):
    """Row and error counts per hour and log type. Late records always update their hour."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "log_hour timestamp, log_type string, row_count bigint, errors bigint, "
            "streamed_rows bigint"
        )
        super().__init__(spark, path, schema, partition_by_date("log_hour"))

    def _add(self, logs: DataFrame, is_streamed: bool, step: Step) -> None:
        counts = (
            logs.dropna(subset="log_ts")
            .groupBy(bucket_start("log_ts", HOUR).alias("log_hour"), "log_type")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_error()).alias("errors"),
                F.count_if(F.lit(is_streamed)).alias("streamed_rows"),
            )
        )
        self.add_counts(counts, ["log_hour", "log_type"], step)

    def learn(self, logs: DataFrame) -> None:
        """Backfill the summary from historical logs. Subsequent calls are no-ops."""
        self._add(logs, False, Step("history", 0))

    def process(self, records: DataFrame, step: Step) -> None:
        """Add a micro-batch's counts to the summary."""
        self._add(records, True, step)


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an hourly summary from historical logs, then upsert counts from the topic.

    Returns `row_count` and `errors` by `log_hour` and `log_type`, plus `streamed_rows`, the number
    of rows that came from the topic. Late records are always counted.
    """
    summary = HourlySummary(spark, new_scratch_path(spark))
    summary.learn(read_table(spark, data_dir, "all_logs"))
    process_available(stream_records(spark, data_dir), summary.process)
    return summary.read()
