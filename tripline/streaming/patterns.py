"""Alerts on message text: rule matches, bursts of matches and previously unseen templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import is_error
from tripline.functions.messages import template
from tripline.functions.times import MINUTE
from tripline.functions.wire import may_be_error
from tripline.operators.patterns import PatternRules
from tripline.operators.ranking import top_n_per_group
from tripline.operators.series import sliding_window_sums
from tripline.operators.timeline import ARRIVAL_ORDER
from tripline.operators.trailing import AlertRule
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize, new_scratch_path
from tripline.sources.table import Partitioning, Step, Table, partition_by_date
from tripline.streaming.ordering import process_available_in_order
from tripline.streaming.runner import process_available, stream_records

_TEMPLATE_BUCKETS = 16


class PatternAlerts(Table):
    """A table with one alert per record and matching rule."""

    def __init__(self, spark: SparkSession, path: str, rules: PatternRules):
        schema = (
            "msg_id bigint, rule_id string, log_level string, message string, log_ts timestamp, "
            "arrived_at timestamp"
        )
        super().__init__(spark, path, schema, partition_by_date("arrived_at"))
        self._rules = rules

    def process(self, records: DataFrame, step: Step) -> None:
        """Match a micro-batch against the rules and append the resulting alerts."""
        self.append(self._rules.matches(records), step)


def pattern_alert_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the pattern rules into an alert table.

    Returns one alert per record and rule whose regex matches its message, with `msg_id`, `rule_id`,
    `log_level`, `message` and `log_ts`. Rules that fail to compile are logged and skipped.
    """
    rules = PatternRules(read_table(spark, data_dir, "pattern_rules"))
    alerts = PatternAlerts(spark, new_scratch_path(spark), rules)
    process_available(stream_records(spark, data_dir), alerts.process)
    return alerts.read().drop("arrived_at")


class BurstAlerts:
    """Alerts when a rule's match count reaches the threshold within a sliding window.

    Windows use arrival time and slide by one minute. The `counts` table stores every window, and
    `alerts` stores those at or above the threshold. Counts are incremental, so a match is included
    no matter how late it is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: PatternRules,
        burst_rule: AlertRule = AlertRule(),
    ):
        schema = "rule_id string, window_end timestamp, matches bigint"
        self.counts = Table(
            spark, f"{path}/counts", schema, partition_by_date("window_end")
        )
        self.alerts = Table(
            spark, f"{path}/alerts", schema, partition_by_date("window_end")
        )
        self._rules, self._burst = rules, burst_rule

    def process(self, records: DataFrame, step: Step) -> None:
        """Count a micro-batch's matches and recompute alerts for the affected date partitions."""
        if self.alerts.has(step):
            return
        matches = self._rules.matches(records.select("arrived_at", "message"))
        increments = {"matches": F.lit(1)}
        window_seconds = self._burst.window_seconds
        batch_counts = materialize(
            sliding_window_sums(
                matches, "arrived_at", increments, window_seconds, MINUTE, ["rule_id"]
            )
        )
        self.counts.add_counts(batch_counts, ["rule_id", "window_end"], step)
        affected_dates = self.counts.labels_of(batch_counts)
        bursts = self.counts.read(affected_dates).where(
            F.col("matches") >= self._burst.threshold
        )
        self.alerts.swap(self.alerts.folders(affected_dates), bursts, step)

    def read(self) -> DataFrame:
        """Return all alerts so far, with their latest counts."""
        return self.alerts.read()


def stream_pattern_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and alert when a rule matches at least ten records within five minutes.

    Windows use arrival time and slide by one minute. Returns `rule_id`, `window_end` and the number
    of `matches`.
    """
    rules = PatternRules(read_table(spark, data_dir, "pattern_rules"))
    alerts = BurstAlerts(spark, new_scratch_path(spark), rules)
    process_available(stream_records(spark, data_dir), alerts.process)
    return alerts.read()


class NewTemplates:
    """Reports the first error for each template not seen in historical logs at any log level.

    The `known` table is hash-partitioned, with one directory per bucket. A micro-batch reads only
    the buckets its templates hash to, and writes nothing unless it contains a new template.
    """

    columns = "producer_id bigint, log_level string, message string"

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "template string, msg_id bigint, arrived_at timestamp, producer_id bigint, "
            "message string"
        )
        self.announcements = Table(
            spark, f"{path}/announcements", schema, partition_by_date("arrived_at")
        )
        partitioning = Partitioning(
            "bucket", f"string(pmod(xxhash64(template), {_TEMPLATE_BUCKETS}))"
        )
        self.known = Table(spark, f"{path}/known", "template string", partitioning)

    def learn(self, logs: DataFrame) -> None:
        """Seed the known templates from historical logs. Subsequent calls are no-ops."""
        templates = (
            logs.dropna(subset="message")
            .select(template().alias("template"))
            .distinct()
        )
        self.known.append(self.known.gathered(templates), Step("history", 0))

    def process(self, records: DataFrame, step: Step) -> None:
        """Report a micro-batch's unseen error templates and mark them as known."""
        if self.known.has(step):
            return
        errors = records.where(is_error()).dropna(subset="message")
        errors = errors.withColumn("template", template())
        first_errors = materialize(
            top_n_per_group(errors, ["template"], ARRIVAL_ORDER, 1)
        )
        known_templates = self.known.read(self.known.labels_of(first_errors))
        alerts = self.announcements.append(
            first_errors.join(known_templates, "template", "anti"), step
        )
        if alerts.inputFiles():
            self.known.merge(alerts.select("template"), self._united, step)

    def _united(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return self.known.gathered(existing.union(incoming))

    def read(self) -> DataFrame:
        """Return all new-template alerts so far."""
        return self.announcements.read()


def stream_new_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and report error templates that do not appear in the historical logs.

    Returns each new `template` with the `msg_id`, `arrived_at`, `producer_id` and full `message`
    of its first error.
    """
    monitor = NewTemplates(spark, new_scratch_path(spark))
    monitor.learn(read_table(spark, data_dir, "all_logs"))
    process_available_in_order(
        stream_records(spark, data_dir, only=may_be_error()).where(is_error()), monitor
    )
    return monitor.read()
