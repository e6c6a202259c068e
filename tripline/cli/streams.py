"""Streaming commands that publish to or consume from the log topic."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripline.cli.options import (
    CONSOLE_OPTIONS,
    DATABASE_OPTIONS,
    ORDERING_OPTIONS,
    ALERT_RULE_OPTIONS,
    STREAM_OPTIONS,
    STREAMING_JOBS,
    command,
    get_console,
    get_database_table,
    read_with_table_schema,
    get_alert_rule,
)
from tripline.operators.patterns import PatternRules
from tripline.operators.records import parse_messages
from tripline.operators.trailing import AlertRule
from tripline.plans.learning.incidents import IncidentDetector
from tripline.plans.quality.payloads import Quarantine
from tripline.sources.datasets import EVENT_SCHEMA, SCHEMAS, stream_files
from tripline.sources.store import LogStore
from tripline.sources.table import Step
from tripline.sources.topics import read_topic
from tripline.streaming.ingest import (
    BatchAlerts,
    filter_error_records,
    store_and_alert,
    with_rolling_expiry,
)
from tripline.streaming.live import LiveMonitor
from tripline.streaming.monitor import (
    ProducerMonitor,
    TrailingMonitor,
    TransitionMonitor,
)
from tripline.streaming.ordering import (
    GRACE_SECONDS,
    OrderedJob,
    ReadOrderBuffer,
    ReorderBuffer,
)
from tripline.streaming.patterns import BurstAlerts, NewTemplates, PatternAlerts
from tripline.streaming.publish import start_echo, start_publishing
from tripline.streaming.runner import Processor, start, start_parquet_sink, to_records
from tripline.streaming.scores import IncidentScores


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_topic(spark, args.source, args.batch_limit)


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return to_records(_read_messages(spark, args))


def _consume(stream_df: DataFrame, args: Namespace, processor: Processor) -> None:
    start(stream_df, processor, args.progress, args.follow).awaitTermination()


def _ingest_into_store(store: LogStore, args: Namespace, processor: Processor) -> None:
    if args.keep is not None:
        processor = with_rolling_expiry(processor, store, timedelta(hours=args.keep))
    _consume(_read_records(store.spark, args), args, processor)


def _consume_in_order(spark: SparkSession, args: Namespace, job: OrderedJob) -> None:
    """Feed the topic to `job` through a reorder buffer.

    An unbounded stream must limit how long it waits for lagging partitions, whereas a bounded
    stream can wait for all of its input.
    """
    no_wait_limit = args.grace is None and not args.partitions
    grace_seconds = (
        GRACE_SECONDS if no_wait_limit and args.follow is not None else args.grace
    )
    buffer = ReorderBuffer(spark, args.output, job, grace_seconds, args.partitions)
    _consume(parse_messages(_read_messages(spark, args)), args, buffer.process)
    buffer.flush()


@command("--events", "--destination", "--progress", "--follow", *CONSOLE_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish application events to the log topic."""
    events_df = stream_files(spark, args.events, EVENT_SCHEMA)
    queries = [
        start_publishing(
            events_df, args.destination, f"{args.progress}/topic", args.follow
        )
    ]
    if console := get_console(args):
        queries.append(
            start_echo(events_df, console, f"{args.progress}/console", args.follow)
        )
    for query in queries:
        query.awaitTermination()


@command(*STREAM_OPTIONS, "--output")
def capture(spark: SparkSession, args: Namespace) -> None:
    """Write the topic's raw messages to Parquet, for jobs that read a captured topic."""
    messages_df = _read_messages(spark, args)
    start_parquet_sink(
        messages_df, args.output, args.progress, args.follow
    ).awaitTermination()


@command(*STREAM_OPTIONS, "--store", "--keep")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append every record from the topic to the log store."""
    store = LogStore(spark, args.store)
    _ingest_into_store(store, args, store.append)


@command(
    *STREAM_OPTIONS, "--store", "--keep", "--output", "--threshold", *CONSOLE_OPTIONS
)
def process(spark: SparkSession, args: Namespace) -> None:
    """Ingest records and raise batch alerts, stopping if either step fails."""
    alerts = BatchAlerts(
        spark, args.output, AlertRule(args.threshold), get_console(args)
    )
    store = LogStore(spark, args.store)
    _ingest_into_store(store, args, store_and_alert(store, alerts))


@command(*STREAM_OPTIONS, *DATABASE_OPTIONS)
def ingest_database(spark: SparkSession, args: Namespace) -> None:
    """Append every record from the topic to a database table."""
    _consume(_read_records(spark, args), args, get_database_table(spark, args).append)


@command(*STREAM_OPTIONS, "--output", "--strict")
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the topic into valid records and quarantined messages."""
    quarantine_tables = Quarantine(spark, args.output)

    def validate_batch(messages_df: DataFrame, step: Step) -> None:
        quarantine_tables.screen(messages_df, args.strict, step)

    _consume(_read_messages(spark, args), args, validate_batch)


@command(*STREAM_OPTIONS, "--output")
def errors(spark: SparkSession, args: Namespace) -> None:
    """Append ERROR records to a separate table."""
    errors_df = filter_error_records(_read_messages(spark, args))
    start_parquet_sink(
        errors_df, args.output, args.progress, args.follow
    ).awaitTermination()


@command(
    *STREAM_OPTIONS,
    "--output",
    *ALERT_RULE_OPTIONS,
    *ORDERING_OPTIONS,
    *CONSOLE_OPTIONS,
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Raise trailing-window alerts based on broker timestamps."""
    trailing_monitor = TrailingMonitor(
        spark, args.output, get_alert_rule(args), get_console(args)
    )
    _consume_in_order(spark, args, trailing_monitor)


@command(*STREAM_OPTIONS, "--output", *ALERT_RULE_OPTIONS, "--grace", *CONSOLE_OPTIONS)
def monitor_reads(spark: SparkSession, args: Namespace) -> None:
    """Raise trailing-window alerts on message files that record each read time in `read_at`."""
    trailing_monitor = TrailingMonitor(
        spark, args.output, get_alert_rule(args), get_console(args)
    )
    grace_seconds = GRACE_SECONDS if args.grace is None else args.grace
    buffer = ReadOrderBuffer(spark, args.output, trailing_monitor, grace_seconds)
    reads_df = stream_files(
        spark, args.source, SCHEMAS["log_reads"], args.batch_limit, whole=True
    )
    _consume(parse_messages(reads_df), args, buffer.process)
    buffer.flush()


@command(*STREAM_OPTIONS, "--output", *ALERT_RULE_OPTIONS, *CONSOLE_OPTIONS)
def monitor_live(spark: SparkSession, args: Namespace) -> None:
    """Raise batch and trailing-window alerts based on wall-clock time."""
    live_monitor = LiveMonitor(
        spark, args.output, get_alert_rule(args), get_console(args)
    )
    live_monitor.start(
        _read_records(spark, args), args.progress, args.follow
    ).awaitTermination()


@command(*STREAM_OPTIONS, "--output", *ALERT_RULE_OPTIONS, *ORDERING_OPTIONS)
def monitor_producers(spark: SparkSession, args: Namespace) -> None:
    """Raise trailing-window alerts per producer."""
    _consume_in_order(
        spark, args, ProducerMonitor(spark, args.output, get_alert_rule(args))
    )


@command(
    *STREAM_OPTIONS,
    "--output",
    *ALERT_RULE_OPTIONS,
    "--resolve-below",
    *ORDERING_OPTIONS,
)
def monitor_transitions(spark: SparkSession, args: Namespace) -> None:
    """Notify when the trailing-window alert starts firing or resolves."""
    transition_monitor = TransitionMonitor(
        spark, args.output, get_alert_rule(args), args.resolve_below
    )
    _consume_in_order(spark, args, transition_monitor)


@command(*STREAM_OPTIONS, "--rules", "--output", "--bursts", *ALERT_RULE_OPTIONS)
def monitor_patterns(spark: SparkSession, args: Namespace) -> None:
    """Alert on messages that match pattern rules."""
    records_df = _read_records(spark, args)
    rules = PatternRules(read_with_table_schema(spark, args.rules, "pattern_rules"))
    if args.bursts:
        _consume(
            records_df,
            args,
            BurstAlerts(spark, args.output, rules, get_alert_rule(args)).process,
        )
    else:
        _consume(records_df, args, PatternAlerts(spark, args.output, rules).process)


@command(*STREAM_OPTIONS, "--model", "--output")
def monitor_incidents(spark: SparkSession, args: Namespace) -> None:
    """Score each one-minute window of the topic with a model from `train incidents`."""
    scorer = IncidentScores(
        spark, args.output, IncidentDetector.load(spark, args.model)
    )
    _consume(_read_records(spark, args), args, scorer.process)


@command("watcher", *STREAM_OPTIONS, "--output", "--learn-from", *ORDERING_OPTIONS)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming job to keep its output table up to date."""
    job = STREAMING_JOBS[args.watcher](spark, args.output)
    if args.learn_from:
        if not hasattr(job, "learn"):
            raise SystemExit(f"{args.watcher} does not learn from a store")
        job.learn(LogStore(spark, args.learn_from).logs())
    if isinstance(job, NewTemplates):
        _consume_in_order(spark, args, job)
    else:
        _consume(_read_records(spark, args), args, job.process)
