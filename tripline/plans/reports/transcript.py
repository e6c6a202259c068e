"""Console output of the alerter, processor and publisher, stored in one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.lines import (
    PRODUCED_PREFIX,
    window_alert_line,
    window_status_line,
)
from tripline.operators.records import event_messages, parse_messages
from tripline.operators.timeline import ARRIVAL_ORDER, Timeline
from tripline.operators.trailing import AlertRule, count_trailing_errors
from tripline.sources.console import Console
from tripline.sources.datasets import read_table
from tripline.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)
from tripline.sources.table import Partitioning, Table
from tripline.streaming.ingest import count_batches, with_batch_lines


def _number_lines(
    df: DataFrame, order_by: Sequence[str], program: str, *lines: Column | str
) -> DataFrame:
    """Explode non-null `lines` into rows, numbered by `line_no` across the program's output."""
    df, row_count = materialize_with_count(df)
    non_null_lines = F.array_compact(F.array(*lines))
    return (
        Timeline(df, order=order_by, size=row_count)
        .running_sums(df.withColumn("so_far", F.size(non_null_lines)), ["so_far"])
        .withColumn("lines", non_null_lines)
        .select("*", F.posexplode("lines").alias("place", "line"))
        .withColumn("line_no", F.expr("so_far - size(lines) + place + 1"))
        .withColumn("program", F.lit(program))
    )


class Transcript(Table):
    """Output lines per `program`, numbered from 1, with published records in `record_text`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "program string, line_no bigint, line string, record_text string"
        super().__init__(spark, path, schema, Partitioning("printed_by", "program"))

    def record(
        self, messages: DataFrame, events: DataFrame, rule: AlertRule = AlertRule()
    ) -> None:
        """Overwrite the transcript with the programs' output for `messages` and `events`."""
        columns = [*ARRIVAL_ORDER, "batch_id", "log_level", "log_ts"]
        records = materialize(parse_messages(messages).select(columns))
        seconds = rule.window_seconds
        alert = F.when(rule.reached(), window_alert_line(seconds, "arrived_at"))
        counts = count_trailing_errors(records, seconds)
        alerter = _number_lines(
            counts, ARRIVAL_ORDER, "alerter", alert, window_status_line(seconds)
        )
        batches = with_batch_lines(count_batches(records), rule)
        processor = _number_lines(
            batches, ["batch_id"], "processor", "status_line", "alert_line"
        )
        published = event_messages(events).selectExpr(
            *ARRIVAL_ORDER, "string(payload) AS record_text"
        )
        publisher = _number_lines(
            published, ARRIVAL_ORDER, "publisher", F.lit(PRODUCED_PREFIX)
        )
        alerter_lines, processor_lines, publisher_lines = (
            df.to(self.schema) for df in (alerter, processor, publisher)
        )
        self.swap(
            self.folders(), alerter_lines.union(processor_lines).union(publisher_lines)
        )

    def show(self, console: Console) -> None:
        """Print the stored lines, ordered by program and line number."""
        lines = self.read().orderBy("program", "line_no")
        console.show(lines.select(F.concat_ws(" ", "line", "record_text")))


def console_transcript(
    spark: SparkSession, data_dir: str, console: Console | None = None
) -> DataFrame:
    """Store every alert, status and published-record line for the topic and the events.

    Returns `program` (alerter, processor or publisher), `line_no` and `line`. Publisher rows also
    carry the payload in `record_text`. If `console` is given, all lines are printed as well.
    """
    transcript = Transcript(spark, new_scratch_path(spark))
    transcript.record(
        *(read_table(spark, data_dir, name) for name in ("log_topic", "app_events"))
    )
    if console:
        transcript.show(console)
    return transcript.read()
