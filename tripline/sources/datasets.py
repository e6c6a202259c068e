"""Schemas and readers for input tables, each a Parquet file or directory named `<table>.parquet`.

The data directory may contain a live log store named `all_logs` instead of `all_logs.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.sources.filesystem import Folder
from tripline.sources.table import open_table

MESSAGE_SCHEMA = (
    "msg_id bigint, topic_partition bigint, msg_offset bigint, arrived_at timestamp, "
    "batch_id bigint, producer_id bigint, payload binary"
)
LOG_COLUMNS = ("log_level", "log_type", "message", "log_ts")
LOG_SCHEMA = "log_level string, log_type string, message string, log_ts timestamp"
EVENT_SCHEMA = (
    "event_id bigint, occurred_at timestamp, event_kind string, user_id bigint, "
    "product_id bigint, order_id bigint, amount decimal(12,2), detail string"
)
SCHEMAS = {
    "log_topic": MESSAGE_SCHEMA,
    "log_redelivery": MESSAGE_SCHEMA,
    "log_reads": f"{MESSAGE_SCHEMA}, read_at timestamp",
    "all_logs": LOG_SCHEMA,
    "log_archive": (
        "file_name string, line_no bigint, ts_text string, log_level string, log_type string, "
        "message string"
    ),
    "app_events": EVENT_SCHEMA,
    "incidents": "incident_id bigint, opened_at timestamp, closed_at timestamp, cause string",
    "pattern_rules": "rule_id string, rule_pattern string",
    "threshold_rules": (
        "rule_id string, log_level string, log_type string, window_seconds int, threshold int"
    ),
}

# Big enough to saturate a large cluster, but small enough to retry after a failure.
_BATCH_BYTES = 512 << 30
# Spark's minimum input split size, and the smaller size that justifies a separate parsing task.
_SPLIT_BYTES, _PARSE_BYTES = 4 << 20, 900 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    if name == "all_logs" and Folder(spark, data_dir).exists(name):
        return open_table(spark, f"{data_dir}/{name}").read().select(*LOG_COLUMNS)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_small_file(messages: DataFrame, path: str) -> DataFrame:
    """Repartition a small file's messages if that at least doubles the parsing parallelism.

    Files that already use all cores are never shuffled, nor are directories, which may grow.
    """
    spark = messages.sparkSession
    source = Folder(spark, path)
    size_bytes = source.size("") if source.is_file() else 0
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _PARSE_BYTES
    )
    should_repartition = num_partitions >= 2 * (size_bytes // _SPLIT_BYTES + 1)
    return (
        messages.repartition(num_partitions, "msg_id")
        if should_repartition
        else messages
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str = MESSAGE_SCHEMA,
    files_per_batch: int | None = None,
    whole: bool = False,
) -> DataFrame:
    """Read a Parquet file or a growing directory of them as a stream, oldest file first.

    A backlog is split into micro-batches of `files_per_batch` files. If that is unset, batches are
    limited by size, unless `whole` is True.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole:
        reader = reader.option("maxBytesPerTrigger", _BATCH_BYTES)
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    if Folder(spark, path).is_file():
        # The file source only accepts a single file if its path is a glob pattern.
        name = f"{{{name}}}"
    df = reader.parquet(f"{parent}{separator}{name}")
    return repartition_small_file(df, path) if "payload" in df.columns else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` as a stream."""
    return stream_files(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
