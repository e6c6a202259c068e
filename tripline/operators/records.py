"""Parse raw messages into typed log records, and serialize application events as raw messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import messages as forms
from tripline.functions.levels import ERROR, INFO, WARNING
from tripline.functions.lines import format_template
from tripline.functions.times import bucket_start, parse_wire_time
from tripline.functions.wire import (
    WIRE_SCHEMA,
    encode_record,
    parse_wrapped_json,
    unwrap_json,
)
from tripline.sources.datasets import read_table, repartition_small_file


def parse_messages(messages: DataFrame, only: Column | None = None) -> DataFrame:
    """Add `ts_text`, `log_level`, `log_type`, `message` and `log_ts`, parsed from `payload`.

    Bad input never drops a row or raises: a malformed payload yields null fields, and an invalid
    timestamp yields a null `log_ts`. `only` is an optional predicate, such as `may_be_error`.
    Payloads that fail it are not parsed and also yield null fields.
    """
    payload = F.col("payload") if only is None else F.when(only, F.col("payload"))
    record = F.col("record")
    fields = F.struct(
        record["timestamp"].alias("ts_text"),
        *(record[key].alias(key) for key in ("log_level", "log_type", "message")),
        parse_wire_time(record["timestamp"]).alias("log_ts"),
    )
    # The generator blocks predicate pushdown, which would re-parse the JSON for each filter.
    return (
        messages.withColumn(
            "record", parse_wrapped_json(payload, f"struct<{WIRE_SCHEMA}>")
        )
        .withColumn("record", unwrap_json(record))
        .select(*messages.columns, F.inline(F.array(fields)))
    )


def read_records(
    spark: SparkSession, data_dir: str, only: Column | None = None
) -> DataFrame:
    """Read and parse the captured topic messages in `data_dir`."""
    messages = read_table(spark, data_dir, "log_topic")
    return parse_messages(
        repartition_small_file(messages, f"{data_dir}/log_topic.parquet"), only
    )


def _event_log_formats() -> dict[str, tuple[str, str, Column]]:
    """Map each application event kind to its log level, log type and message expression."""

    def format_activity(action: str) -> Column:
        return format_template(
            forms.ACTIVITY_TEMPLATE, "user_id", F.lit(action), "product_id"
        )

    return {
        "view": (INFO, "user_activity", format_activity(forms.VIEWED)),
        "cart": (INFO, "user_activity", format_activity(forms.CARTED)),
        "purchase": (INFO, "user_activity", format_activity(forms.PURCHASED)),
        "payment_ok": (
            INFO,
            "payment",
            format_template(forms.PAYMENT_SUCCESS_TEMPLATE, "order_id", "amount"),
        ),
        "payment_failed": (
            ERROR,
            "payment",
            format_template(forms.PAYMENT_FAILURE_TEMPLATE, "order_id", "detail"),
        ),
        "server_warning": (WARNING, "server_error", F.col("detail")),
        "server_error": (ERROR, "server_error", F.col("detail")),
        "heartbeat": (INFO, "Server", F.col("detail")),
    }


def render_events(events: DataFrame) -> DataFrame:
    """Convert events of known kinds to log records; `message` is null if a value is missing."""
    formats = _event_log_formats()
    kind = F.col("event_kind")
    levels, log_types, messages = zip(*formats.values())

    def select_by_kind(values: Sequence[Column | str]) -> Column:
        return F.coalesce(
            *(F.when(kind == name, value) for name, value in zip(formats, values))
        )

    return events.where(kind.isin(*formats)).select(
        "event_id",
        "occurred_at",
        select_by_kind(levels).alias("log_level"),
        select_by_kind(log_types).alias("log_type"),
        select_by_kind(messages).alias("message"),
        bucket_start("occurred_at", 1).alias("log_ts"),
    )


def event_messages(events: DataFrame) -> DataFrame:
    """Serialize events as topic messages, reusing each event's ID and timestamp."""
    return render_events(events).select(
        F.col("event_id").alias("msg_id"),
        F.col("occurred_at").alias("arrived_at"),
        encode_record().alias("payload"),
    )
