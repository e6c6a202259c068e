"""Publish application events to the log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions.lines import PRODUCED_PREFIX, format_template
from tripline.operators.records import event_messages, parse_messages
from tripline.sources.console import Console
from tripline.sources.datasets import MESSAGE_SCHEMA, stream_table
from tripline.sources.scratch import new_scratch_path
from tripline.sources.topics import topic_writer
from tripline.streaming.runner import start_stream, start


def start_publishing(
    events: DataFrame,
    address: str,
    checkpoint_path: str,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Publish one unkeyed JSON message to the topic for each streamed event of a known type."""
    return start_stream(
        topic_writer(event_messages(events), address), checkpoint_path, trigger_seconds
    )


def start_echo(
    events: DataFrame,
    console: Console,
    checkpoint_path: str,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Print the payloads that `start_publishing` sends for the same events."""
    lines = event_messages(events).select(
        format_template(f"{PRODUCED_PREFIX} {{}}", "payload")
    )
    return start(
        lines,
        lambda batch_df, _: console.show(batch_df),
        checkpoint_path,
        trigger_seconds,
    )


def publish_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish application events to a file-based topic, then read back and parse the messages.

    Returns one row per event of a known type, with its `event_id`, the JSON `payload` and the
    parsed fields `ts_text`, `log_level`, `log_type` and `message`.
    """
    topic_path = new_scratch_path(spark)
    events = stream_table(spark, data_dir, "app_events")
    start_publishing(events, topic_path, new_scratch_path(spark)).awaitTermination()
    return parse_messages(spark.read.schema(MESSAGE_SCHEMA).parquet(topic_path)).select(
        F.col("msg_id").alias("event_id"),
        "ts_text",
        "log_level",
        "log_type",
        "message",
        F.col("payload").cast("string"),
    )
