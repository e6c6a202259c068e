"""Compact stored logs by day or export them in the wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.messages import message_bytes
from tripline.functions.times import utc_date
from tripline.functions.wire import WIRE_SCHEMA, WRITE_NULLS, wire_fields
from tripline.sources.datasets import read_table
from tripline.sources.scratch import new_scratch_path
from tripline.sources.store import LogStore
from tripline.sources.table import Table


def compute_daily_manifest(store: LogStore) -> DataFrame:
    """Compute a manifest from the store's files: one row per date, plus one for null timestamps."""
    return (
        store.read()
        .withColumn("file", F.input_file_name())
        .groupBy(utc_date("log_ts").alias("log_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(message_bytes()).alias("message_bytes"),
            F.min("log_ts").alias("first_ts"),
            F.max("log_ts").alias("last_ts"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def compact_store_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored logs into a few files per day and return the manifest.

    The manifest has one row per `log_date` (null for rows without a timestamp) with `row_count`,
    `message_bytes`, `first_ts`, `last_ts` and `file_count`.
    """
    store = LogStore(spark, new_scratch_path(spark))
    store.append(store.gathered(read_table(spark, data_dir, "all_logs")))
    return compute_daily_manifest(store)


class WireExport(Table):
    """JSON Lines files in the wire format, stored in one subfolder that each export overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, WIRE_SCHEMA, file_format="json", options=WRITE_NULLS
        )

    def replace_with(self, logs: DataFrame) -> None:
        """Overwrite the previous export with `logs`, one line per row."""
        self.swap(self.folders(), logs.select(*wire_fields()))


def export_wire_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored logs as JSON files and read them back with the wire schema.

    Returns one row per exported line with `ts_text`, `log_level`, `log_type` and `message`. The
    round trip is lossless except for fractional seconds.
    """
    export = WireExport(spark, new_scratch_path(spark))
    export.replace_with(read_table(spark, data_dir, "all_logs"))
    return export.read().withColumnRenamed("timestamp", "ts_text")
