"""Read and write the log topic, backed by Kafka or a directory of Parquet message files.

An address is `kafka://<host:port>[,<host:port>...]/<topic>` or a path. Both produce the same
message schema, so downstream code is source-agnostic. Kafka requires Spark's connector package,
whose options may follow the address, as in `?kafka.security.protocol=SSL&minPartitions=400`.
"""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripline.sources.datasets import stream_files

_KAFKA = "kafka://"
_PRODUCER_HEADER = "producer_id"
_MAX_PARTITIONS = 1 << 16
_BATCH_MESSAGES = 2_000_000_000
# Without this limit, a backlog gets one task per topic partition, regardless of cluster size.
_TASK_MESSAGES = 500_000


def _split_address(address: str) -> tuple[dict[str, str], str]:
    """Parse a Kafka address into connection options and a topic name."""
    _, brokers, path, query, _ = urlsplit(address)
    if not brokers or not path.strip("/"):
        raise ValueError("expected an address of the form kafka://<brokers>/<topic>")
    return {"kafka.bootstrap.servers": brokers, **dict(parse_qsl(query))}, path.strip(
        "/"
    )


def kafka_source_options(
    address: str, batch_limit: int | None = None
) -> dict[str, str]:
    """Build reader options that start at the earliest offset, unless the address overrides it."""
    connection_options, topic = _split_address(address)
    options = {
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    options["maxOffsetsPerTrigger"] = str(batch_limit or _BATCH_MESSAGES)
    options["maxRecordsPerPartition"] = str(_TASK_MESSAGES)
    return options | connection_options


def kafka_sink_options(address: str) -> dict[str, str]:
    """Build writer options for the topic."""
    connection_options, topic = _split_address(address)
    return {"topic": topic, **connection_options}


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Kafka rows to the message schema. `msg_id` increases with each partition's offset."""
    producer = F.get(
        F.filter("headers", lambda header: header["key"] == _PRODUCER_HEADER), 0
    )
    return df.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("msg_id"),
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.lit(None).cast("long").alias("batch_id"),
        producer["value"].cast("string").try_cast("long").alias("producer_id"),
        F.col("value").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed rows for the Kafka sink."""
    return messages.select(F.col("payload").alias("value"))


def read_topic(
    spark: SparkSession, address: str, batch_limit: int | None = None
) -> DataFrame:
    """Read the topic as a stream. `batch_limit` caps Kafka messages or files per micro-batch."""
    if not address.startswith(_KAFKA):
        return stream_files(spark, address, files_per_batch=batch_limit)
    options = kafka_source_options(address, batch_limit)
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def topic_writer(messages: DataFrame, address: str) -> DataStreamWriter:
    """Build a message stream writer: exactly-once for a directory, at-least-once for Kafka."""
    if not address.startswith(_KAFKA):
        return messages.writeStream.format("parquet").option("path", address)
    return (
        to_kafka(messages)
        .writeStream.format("kafka")
        .options(**kafka_sink_options(address))
    )
