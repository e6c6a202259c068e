"""Scheduled commands: alert polling, daily runs, retention and table maintenance."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tripline.cli.options import (
    RETENTION_OPTIONS,
    DATABASE_OPTIONS,
    ALERT_RULE_OPTIONS,
    command,
    get_database_table,
    deliver,
    get_current_time,
    read_with_table_schema,
    get_retention,
    get_alert_rule,
)
from tripline.plans.alerting.stored import log_polled_alerts, get_poll_watermark
from tripline.plans.daily.chain import DailyChain
from tripline.plans.daily.incremental import IncrementalRuns
from tripline.plans.store import archive, layout, retention
from tripline.sources.alert_log import AlertLog
from tripline.sources.datasets import EVENT_SCHEMA, stream_files
from tripline.sources.store import LogStore
from tripline.sources.table import Table, open_table


def _report_reclaimable_space(table: Table) -> None:
    for path, size_bytes in table.reclaimable().items():
        print(f"{size_bytes}\t{path}")


@command(
    "--events",
    "--store",
    "--output",
    "--topic",
    *ALERT_RULE_OPTIONS,
    *RETENTION_OPTIONS,
    "--save",
)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline: publish, ingest, alert, then apply retention."""
    store = LogStore(spark, args.store)
    pipeline = DailyChain(
        store, args.output, args.topic, get_alert_rule(args), get_retention(args)
    )
    deliver(
        pipeline.run(
            stream_files(spark, args.events, EVENT_SCHEMA), get_current_time(args)
        ),
        args,
    )


@command("--captured", "--store", "--output", *ALERT_RULE_OPTIONS, *RETENTION_OPTIONS)
def resume(spark: SparkSession, args: Namespace) -> None:
    """Ingest messages captured since the last run, raise alerts and apply retention."""
    store = LogStore(spark, args.store)
    pipeline = IncrementalRuns(
        store, args.output, get_alert_rule(args), get_retention(args)
    )
    pipeline.run(
        read_with_table_schema(spark, args.captured, "log_topic"),
        get_current_time(args),
    )


@command("--store", "--output", *ALERT_RULE_OPTIONS, "--poll", "--now")
def poll(spark: SparkSession, args: Namespace) -> None:
    """Run any due polls against the log store and log the resulting alerts."""
    alert_log = AlertLog(spark, args.output)
    rule = get_alert_rule(args)
    logs_df = LogStore(spark, args.store).logs_since(
        get_poll_watermark(alert_log, rule)
    )
    log_polled_alerts(logs_df, alert_log, rule, args.poll, get_current_time(args))


@command(*DATABASE_OPTIONS, "--output", *ALERT_RULE_OPTIONS, "--poll", "--now")
def poll_database(spark: SparkSession, args: Namespace) -> None:
    """Run any due polls against a database table and log the resulting alerts."""
    logs_df = get_database_table(spark, args).logs()
    alert_log = AlertLog(spark, args.output)
    log_polled_alerts(
        logs_df, alert_log, get_alert_rule(args), args.poll, get_current_time(args)
    )


@command("--store", *RETENTION_OPTIONS, "--history")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete expired rows from the log store and list the reclaimable directories."""
    store = LogStore(spark, args.store)
    if args.history:
        history = retention.ExpiryHistory(spark, args.history)
        retention.expire_and_summarize(
            store, history, get_current_time(args), get_retention(args)
        )
    else:
        retention.expire(store, get_current_time(args), get_retention(args))
    _report_reclaimable_space(store)


@command(*DATABASE_OPTIONS, *RETENTION_OPTIONS)
def expire_database(spark: SparkSession, args: Namespace) -> None:
    """Delete expired rows from a database table."""
    deleted_count = get_database_table(spark, args).delete_before(
        get_current_time(args) - get_retention(args)
    )
    print(f"{deleted_count} rows deleted")


@command("folder", *RETENTION_OPTIONS)
def expire_days(spark: SparkSession, args: Namespace) -> None:
    """Drop fully expired date partitions from a table of alerts, counts or scores."""
    table = open_table(spark, args.folder)
    retention.drop_expired_partitions(
        table, get_current_time(args), get_retention(args)
    )
    _report_reclaimable_space(table)


@command("folder")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files into larger ones. Safe to run while a stream is appending."""
    table = open_table(spark, args.folder)
    table.compact()
    _report_reclaimable_space(table)


@command("folders", *RETENTION_OPTIONS)
def tidy(spark: SparkSession, args: Namespace) -> None:
    """Delete expired rows from alert tables and compact the remaining data."""
    tables = [open_table(spark, path) for path in args.folders]
    retention.tidy(tables, get_current_time(args), get_retention(args))
    for table in tables:
        _report_reclaimable_space(table)


@command("folder")
def reclaimable(spark: SparkSession, args: Namespace) -> None:
    """List the size in bytes and path of each directory that a table no longer uses."""
    _report_reclaimable_space(open_table(spark, args.folder))


@command("--logs", "--store")
def load(spark: SparkSession, args: Namespace) -> None:
    """Append existing log rows to the log store."""
    store = LogStore(spark, args.store)
    store.append(store.gathered(read_with_table_schema(spark, args.logs, "all_logs")))


@command("--store", "--output")
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the log store as JSON Lines and print the output directories."""
    exporter = layout.WireExport(spark, args.output)
    exporter.replace_with(LogStore(spark, args.store).logs())
    print(*(f"{args.output}/{subdir}" for subdir in exporter.folders()), sep="\n")


@command("--store", "--archive", "--output")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing log store rows from an archive, writing rejected lines to `--output`."""
    archive_df = read_with_table_schema(spark, args.archive, "log_archive")
    archive.backfill(
        LogStore(spark, args.store),
        archive_df,
        archive.rejected_lines_table(spark, args.output),
    )
