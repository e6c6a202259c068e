"""Limit the store's size: time-based retention, rollups of expired rows, and downsampling."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import INFO, has_level
from tripline.functions.messages import message_bytes
from tripline.functions.times import HOUR, bucket_start, timestamp_lit, utc
from tripline.operators.records import read_records
from tripline.sources.datasets import LOG_COLUMNS, LOG_SCHEMA
from tripline.sources.scratch import new_scratch_path
from tripline.sources.state import StateStore
from tripline.sources.store import RETENTION, LogStore, load_store
from tripline.sources.table import (
    Step,
    Table,
    partition_by_date,
    date_partition_value,
    is_earlier_day,
)

_SUMMARIZER = "summarize"
_HISTORY_KEYS = ("log_hour", "log_level", "log_type")


def is_expired(cutoff: datetime) -> Column:
    """Return whether a row is older than `cutoff`. Rows with a null timestamp never expire."""
    return F.coalesce(F.col("log_ts") < timestamp_lit(cutoff), F.lit(False))


def _find_expired_partitions(
    table: Table, cutoff: datetime
) -> tuple[list[str], list[str]]:
    """Return the directories of fully expired partitions and of the one that spans `cutoff`."""
    if not table.partitioning or not table.partitioning.time:
        raise ValueError("only a table that is laid out by date can be expired")
    cutoff_date = date_partition_value(cutoff)
    expired_dates = [
        value for value in table.labels() if is_earlier_day(value, cutoff_date)
    ]
    is_midnight = (
        date_partition_value(cutoff - timedelta(microseconds=1)) != cutoff_date
    )
    return table.folders(expired_dates), (
        [] if is_midnight else table.folders([cutoff_date])
    )


def _delete_expired_rows(
    table: Table,
    expired_dirs: list[str],
    boundary_dirs: list[str],
    cutoff: datetime,
    step: Step | None,
    compact: bool = False,
) -> None:
    retained = table.scan(boundary_dirs).where(
        F.col(table.partitioning.time) >= timestamp_lit(cutoff)
    )
    if compact and boundary_dirs:
        table.swap_compacted(expired_dirs + boundary_dirs, retained, step)
    else:
        table.swap(
            expired_dirs + boundary_dirs, retained if boundary_dirs else None, step
        )


def expire(
    table: Table,
    now: datetime,
    retention: timedelta = RETENTION,
    step: Step | None = None,
    compact: bool = False,
) -> None:
    """Delete rows older than `now - retention` from any date-partitioned table.

    Fully expired partitions are dropped without being read; only the cutoff date's partition is
    rewritten. With `compact`, the same rewrite also compacts that partition.
    """
    _delete_expired_rows(
        table,
        *_find_expired_partitions(table, now - retention),
        now - retention,
        step,
        compact,
    )


def drop_expired_partitions(table: Table, now: datetime, retention: timedelta) -> None:
    """Drop only the fully expired date partitions. Unlike `expire`, this reads no rows."""
    expired_dirs, _ = _find_expired_partitions(table, now - retention)
    if expired_dirs:
        table.swap(expired_dirs, None)


def tidy(
    tables: Iterable[Table], now: datetime, retention: timedelta = RETENTION
) -> None:
    """Apply retention to each table and compact it. Safe to run while streams are appending."""
    for table in tables:
        expire(table, now, retention, compact=True)
        table.compact()


def retention_cleanup(
    spark: SparkSession, data_dir: str, now: datetime = utc("2025-06-09 06:00:00")
) -> DataFrame:
    """Load the logs into a store and delete the rows older than one day.

    Rows exactly one day older than `now` and rows with a null timestamp are retained. Returns
    the four log columns of the retained rows.
    """
    store = load_store(spark, data_dir)
    expire(store, now)
    return store.logs()


class ExpiryHistory(Table):
    """Hourly counts of the rows that have expired from one store."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "log_hour timestamp, log_level string, log_type string, row_count bigint, "
            "message_bytes bigint"
        )
        super().__init__(spark, path, schema, partition_by_date("log_hour"))
        self.unposted = StateStore(spark, f"{path}/_unposted")

    def post(self, store: LogStore) -> int:
        """Idempotently commit the counts of the store's last cleanup and return its run number."""
        last_run = Step(_SUMMARIZER, store.last_step(_SUMMARIZER) or 0)
        if self.unposted.notes().get("run") == last_run.number:
            self.add_counts(self.unposted.rows(), _HISTORY_KEYS, last_run)
        return last_run.number


def expire_and_summarize(
    store: LogStore,
    history: ExpiryHistory,
    now: datetime,
    retention: timedelta = RETENTION,
) -> None:
    """Delete expired rows and add their counts to the history exactly once.

    Counts are staged before the delete and committed after it. If a run stops in between, the next
    run commits its staged counts if the delete completed and discards them otherwise. No row is
    double-counted or missed, even if the store was appended to or compacted in the meantime.
    """
    run = Step(_SUMMARIZER, history.post(store) + 1)
    cutoff = now - retention
    expired_dirs, boundary_dirs = _find_expired_partitions(store, cutoff)
    counts = (
        store.scan(expired_dirs + boundary_dirs)
        .where(F.col("log_ts") < timestamp_lit(cutoff))
        .withColumn("log_hour", bucket_start("log_ts", HOUR))
        .groupBy(*_HISTORY_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(message_bytes()).alias("message_bytes"),
        )
    )
    history.unposted.save(None, counts, run=run.number)
    _delete_expired_rows(store, expired_dirs, boundary_dirs, cutoff, run)
    history.post(store)


def summarize_then_expire(
    spark: SparkSession, data_dir: str, now: datetime = utc("2025-06-09 00:30:00")
) -> DataFrame:
    """Run two daily cleanups and return an hourly rollup of the deleted rows.

    The cleanups run a day before `now` and at `now`. Returns `row_count` and `message_bytes` by
    `log_hour`, `log_level` and `log_type`, so trends can be tracked beyond the retention period.
    """
    store = load_store(spark, data_dir)
    history = ExpiryHistory(spark, new_scratch_path(spark))
    for cleanup_at in (now - timedelta(days=1), now):
        expire_and_summarize(store, history, cleanup_at)
    return history.read()


def downsample_records(records: DataFrame, downsample_factor: int = 10) -> DataFrame:
    """Sample INFO records and keep all others, adding a `weight` to estimate the original totals.

    Sampling is based on a hash of `msg_id`, so it is deterministic across runs.
    """
    is_info = has_level(INFO)
    is_sampled = F.pmod(F.xxhash64("msg_id"), downsample_factor) == 0
    weight = F.when(is_info, downsample_factor).otherwise(1).alias("weight")
    return records.where(is_sampled | ~is_info).select("msg_id", *LOG_COLUMNS, weight)


def thin_routine_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a weighted 10% sample of the topic's INFO records and all of its other records.

    Returns `msg_id`, the four log columns and the sampling `weight` (10 or 1) to apply to each
    record when counting.
    """
    table = Table(
        spark, new_scratch_path(spark), f"msg_id bigint, {LOG_SCHEMA}, weight int"
    )
    return table.append(downsample_records(read_records(spark, data_dir)))
