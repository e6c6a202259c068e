"""Run streaming queries with exactly-once semantics for each micro-batch."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripline.operators.records import parse_messages
from tripline.sources.datasets import stream_table
from tripline.sources.filesystem import Folder
from tripline.sources.scratch import new_scratch_path, scratch_scope
from tripline.sources.table import Step

Processor = Callable[[DataFrame, Step], object]

_log = logging.getLogger(__name__)


def to_records(messages: DataFrame, only: Column | None = None) -> DataFrame:
    """Parse messages and drop the raw text columns, which cannot be pruned within a micro-batch."""
    return parse_messages(messages, only).drop("payload", "ts_text")


def stream_records(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "log_topic",
    only: Column | None = None,
) -> DataFrame:
    """Read a message table in `data_dir` as a stream of parsed records."""
    return to_records(stream_table(spark, data_dir, table_name), only)


def start_stream(
    writer: DataStreamWriter, checkpoint_path: str, trigger_seconds: float | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from `checkpoint_path`.

    If `trigger_seconds` is set, the query runs indefinitely with that trigger interval. Otherwise
    it processes all available input and stops.
    """
    writer = writer.option("checkpointLocation", checkpoint_path)
    if trigger_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
    ).start()


def start(
    stream: DataFrame,
    processor: Processor,
    checkpoint_path: str,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Like `start_stream`, but call `processor` with each micro-batch and its identifying step.

    Spark replays the last micro-batch after a failure. The replay has the same step, so sinks that
    already committed it skip it. The writer ID is stored in `checkpoint_path`, so a query with a
    new checkpoint, whose batch IDs restart at 0, gets a new writer ID.
    """
    spark = stream.sparkSession
    checkpoint_dir = Folder(spark, checkpoint_path)
    checkpoint_dir.create_text("writer", uuid4().hex)
    writer_id = checkpoint_dir.read_text("writer")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with scratch_scope(spark):
            processor(batch_df, Step(writer_id, batch_id))
        _log.info(
            "micro-batch %d of %s took %.1f s",
            batch_id,
            checkpoint_path,
            time.monotonic() - start_time,
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_stream(writer, checkpoint_path, trigger_seconds)


def start_parquet_sink(
    stream: DataFrame,
    path: str,
    checkpoint_path: str,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Like `start_stream`, but append to a Parquet directory using Spark's built-in file sink."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return start_stream(writer, checkpoint_path, trigger_seconds)


def process_available(stream: DataFrame, processor: Processor) -> None:
    """Process all currently available data, starting from the beginning of the stream."""
    start(stream, processor, new_scratch_path(stream.sparkSession)).awaitTermination()


def materialize_stream(stream: DataFrame) -> DataFrame:
    """Write all currently available stream data to a new scratch table and read it back."""
    spark = stream.sparkSession
    path = new_scratch_path(spark)
    start_parquet_sink(stream, path, new_scratch_path(spark)).awaitTermination()
    return spark.read.schema(stream.schema).parquet(path)
