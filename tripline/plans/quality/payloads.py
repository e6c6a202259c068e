"""Payload quality checks: validation, quarantine, level spellings, schema drift and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import ERROR, has_exact_level, is_error
from tripline.functions.wire import WIRE_KEYS, parse_wrapped_json, unwrap_json
from tripline.operators.records import parse_messages, read_records
from tripline.operators.trailing import AlertRule, expiry_time
from tripline.sources.datasets import LOG_SCHEMA, read_table
from tripline.sources.scratch import materialize, new_scratch_path
from tripline.sources.table import Partitioning, Step, Table


class RejectedMessageError(ValueError):
    """Raised in strict mode for a message that would otherwise be quarantined."""


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add the first failed check as `reason`, or null for valid messages."""
    reason = (
        F.when(F.coalesce(F.octet_length("payload"), F.lit(0)) == 0, "empty_payload")
        .when(~F.is_valid_utf8(F.col("payload").cast("string")), "bad_encoding")
        .when(
            F.coalesce("ts_text", "log_level", "log_type", "message").isNull(),
            "no_fields",
        )
        .when(F.col("ts_text").isNull(), "missing_timestamp")
        .when(F.col("log_ts").isNull(), "bad_timestamp")
        .when(F.coalesce("log_level", F.lit("")) == "", "missing_level")
    )
    return parse_messages(messages).withColumn("reason", reason)


class Quarantine(Table):
    """A table with `outcome=clean` and `outcome=rejected` partitions, written in a single pass."""

    def __init__(self, spark: SparkSession, path: str):
        envelope = "msg_id bigint, producer_id bigint, arrived_at timestamp"
        schema = f"{envelope}, {LOG_SCHEMA}, reason string, payload binary"
        by_outcome = Partitioning("outcome", "if(reason IS NULL, 'clean', 'rejected')")
        super().__init__(spark, path, schema, by_outcome)

    def screen(
        self, messages: DataFrame, strict: bool = False, step: Step | None = None
    ) -> None:
        """Validate messages and append each to the clean or rejected partition.

        If `strict`, any invalid message raises `RejectedMessageError` and nothing is appended.
        """
        is_rejected = F.isnotnull("reason")
        validated = validate_messages(messages)
        validated = validated.withColumn(
            "payload", F.when(is_rejected, F.col("payload"))
        )
        if strict:
            validated = materialize(validated)
            if (
                invalid := validated.where(is_rejected)
                .select("msg_id", "reason")
                .first()
            ):
                raise RejectedMessageError(
                    f"message {invalid.msg_id} is rejected: {invalid.reason}"
                )
        self.append(validated, step)

    def clean(self) -> DataFrame:
        """Return the records that passed validation."""
        return self.read(["clean"]).drop("reason", "payload")

    def rejected(self) -> DataFrame:
        """Return the rejected messages with their `reason` and raw payload."""
        return self.read(["rejected"])


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the topic and list the quarantined messages with their rejection reasons.

    Returns `msg_id`, `producer_id`, `payload_bytes` and the first `reason` that `validate_messages`
    finds. Valid messages are written to the clean partition.
    """
    quarantine = Quarantine(spark, new_scratch_path(spark))
    quarantine.screen(read_table(spark, data_dir, "log_topic"), strict)
    size = (
        F.coalesce(F.octet_length("payload"), F.lit(0))
        .cast("long")
        .alias("payload_bytes")
    )
    return quarantine.rejected().select("msg_id", "producer_id", "reason", size)


def count_level_spellings(records: DataFrame) -> DataFrame:
    """Count records per log level spelling and classify how each spelling matches ERROR.

    Both alerts count `exact` matches, only the trailing alert counts case-insensitive (`folded`)
    matches, and neither counts matches with surrounding spaces (`padded`).
    """
    match_type = (
        F.when(has_exact_level(ERROR), "exact")
        .when(is_error(), "folded")
        .when(F.upper(F.trim("log_level")) == ERROR, "padded")
        .otherwise("none")
    )
    return (
        records.groupBy("log_level")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("producer_id").alias("producers"),
        )
        .withColumn("error_match", match_type)
    )


def level_spelling_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log level spellings in the topic and which of the two alerts count them.

    Returns one row per `log_level`, including null, with counts of `records` and distinct
    `producers`, and `error_match`: exact, folded, padded or none.
    """
    return count_level_spellings(read_records(spark, data_dir))


def count_payload_keys(messages: DataFrame) -> DataFrame:
    """Count messages and producers per top-level JSON key, with first and last arrival times."""
    fields = unwrap_json(F.col("frame"))
    return (
        messages.withColumn(
            "frame", parse_wrapped_json(F.col("payload"), "map<string, string>")
        )
        .withColumn("key_name", F.explode_outer(F.array_distinct(F.map_keys(fields))))
        .dropna(subset="key_name")
        .groupBy("key_name")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("producer_id").alias("producers"),
            F.min("arrived_at").alias("first_seen_at"),
            F.max("arrived_at").alias("last_seen_at"),
        )
        .withColumn("in_schema", F.col("key_name").isin(*WIRE_KEYS))
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys in the topic, including those that the fixed schema silently drops.

    Returns one row per top-level `key_name` with counts of the `messages` and `producers` that use
    it, `first_seen_at`, `last_seen_at` and an `in_schema` flag.
    """
    return count_payload_keys(read_table(spark, data_dir, "log_topic"))


def count_resends(records: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Count byte-identical duplicate payloads per producer.

    Payloads are compared by SHA-256 digest to reduce shuffle size. Duplicates share an event time,
    so if any of them arrives within the alert window, the original does too.
    """
    digest = F.unhex(F.sha2("payload", 256))
    return (
        records.dropna(subset="payload")
        .groupBy("producer_id", digest)
        .agg(
            F.count("*").alias("copies"),
            F.count(expiry_time(is_error(), rule.window_seconds)).alias("counted"),
        )
        .groupBy("producer_id")
        .agg(
            F.expr("sum(copies) AS records"),
            F.expr("sum(copies - 1) AS resent"),
            F.expr("sum(greatest(counted - 1, 0)) AS resent_errors"),
            F.expr("max(copies) AS max_copies"),
        )
    )


def producer_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payloads resent under new IDs and how much they inflate each producer's error count.

    Returns one row per `producer_id` with counts of `records` that have a payload (timestamped or
    not), duplicates (`resent`) and duplicate errors that enter the alert window (`resent_errors`),
    plus the `max_copies` of any one payload.
    """
    return count_resends(read_records(spark, data_dir))
