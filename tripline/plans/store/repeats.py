"""Handle duplicates caused by restarts: redelivered messages and rows appended twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import is_error
from tripline.functions.times import HOUR, bucket_start
from tripline.operators.records import parse_messages
from tripline.sources.datasets import LOG_COLUMNS, LOG_SCHEMA, read_table
from tripline.sources.scratch import materialize, new_scratch_path
from tripline.sources.table import Table, partition_by_date


class KeyedStore(Table):
    """A table of log records keyed by `msg_id`, used to deduplicate redelivered messages."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"msg_id bigint, arrived_at timestamp, {LOG_SCHEMA}, recovered boolean, "
            "redeliveries bigint"
        )
        super().__init__(spark, path, schema, partition_by_date("arrived_at"))

    def records(self) -> DataFrame:
        """Return the records without `arrived_at`, which is only used for partitioning."""
        return self.read().drop("arrived_at")

    def load(self, messages: DataFrame) -> None:
        """Append first deliveries. Their IDs must not already be in the store."""
        default_columns = {"recovered": F.lit(False), "redeliveries": F.lit(0)}
        self.append(parse_messages(messages).withColumns(default_columns))

    def merge_redeliveries(self, messages: DataFrame) -> None:
        """Upsert messages: insert missing ones and set each message's `redeliveries` count.

        Only the affected date partitions are rewritten. Counts are overwritten rather than
        incremented, so the merge is idempotent.
        """
        counts = materialize(messages.groupBy("msg_id").count())
        matched = materialize(
            self.read().select("msg_id", "arrived_at").join(counts, "msg_id")
        )
        deduplicated = messages.groupBy("msg_id", "arrived_at", "payload").count()
        recovered = (
            parse_messages(deduplicated.join(matched, "msg_id", "anti"))
            .withColumns({"recovered": F.lit(True), "redeliveries": F.col("count")})
            .to(self.schema)
        )

        def upsert(existing: DataFrame) -> DataFrame:
            updated = existing.join(counts, "msg_id", "left")
            updated = updated.withColumn(
                "redeliveries", F.coalesce("count", "redeliveries")
            )
            return updated.drop("count").unionByName(recovered)

        self.rewrite(upsert, self.labels_of(matched))


def merge_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge redeliveries into the topic's records, recovering lost messages without duplicates.

    Returns one row per `msg_id` with the four log columns, a `recovered` flag for messages seen
    only in a redelivery, and the number of `redeliveries`.
    """
    store = KeyedStore(spark, new_scratch_path(spark))
    store.load(read_table(spark, data_dir, "log_topic"))
    store.merge_redeliveries(read_table(spark, data_dir, "log_redelivery"))
    return store.records()


def count_duplicates(logs: DataFrame) -> DataFrame:
    """Return the hours with duplicate rows and how much the duplicates inflate the error count."""
    copies = F.col("count")
    return (
        logs.groupBy(*LOG_COLUMNS)
        .count()
        .groupBy(bucket_start("log_ts", HOUR).alias("log_hour"))
        .agg(
            F.sum(copies).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.max(copies).alias("max_copies"),
            F.sum(F.when(is_error(), copies - 1).otherwise(0)).alias("surplus_errors"),
        )
        .where("max_copies > 1")
    )


def repeated_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours in which restarts may have appended duplicate rows. Nothing is deleted.

    Returns each `log_hour` that has duplicates, with its `row_count`, its `distinct_rows`, the
    `max_copies` of any row, and the `surplus_errors` caused by the duplicates.
    """
    return count_duplicates(read_table(spark, data_dir, "all_logs"))
