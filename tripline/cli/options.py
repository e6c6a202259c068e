"""The options that the commands share, and the values that they stand for."""

from __future__ import annotations

import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripline import jobs
from tripline.functions.times import MINUTE, utc
from tripline.operators.trailing import AlertRule
from tripline.plans.learning.incidents import EarlyWarning, IncidentDetector
from tripline.plans.learning.levels import LevelModel
from tripline.sources.console import Console
from tripline.sources.datasets import SCHEMAS
from tripline.sources.jdbc import Database, DatabaseLogTable
from tripline.streaming.ingest import FirstDeliveries
from tripline.streaming.patterns import NewTemplates
from tripline.streaming.summaries import HourlySummary, WindowCounts
from tripline.streaming.timeouts import ErrorBursts, PaymentWatch, SilenceWatch

PASSWORD_ENV_VAR = "TRIPLINE_JDBC_PASSWORD"

STREAMING_JOBS = {
    "first-deliveries": FirstDeliveries,
    "window-counts": WindowCounts,
    "hourly-summary": HourlySummary,
    "new-templates": NewTemplates,
    "payments": PaymentWatch,
    "error-bursts": ErrorBursts,
    "silences": SilenceWatch,
}
MODELS = {
    "levels": LevelModel,
    "incidents": IncidentDetector,
    "early-warning": EarlyWarning,
}

_ADDRESS_HELP = "kafka://<brokers>/<topic>, or a Parquet file or folder of messages"
OPTIONS = {
    "job": dict(choices=jobs.__all__, metavar="JOB", help="see the command `jobs`"),
    "names": dict(nargs="*", metavar="JOB", help="jobs to describe in full"),
    "watcher": dict(choices=STREAMING_JOBS),
    "kind": dict(choices=MODELS),
    "folder": dict(
        help="folder of the log store, or of any other table that a command wrote"
    ),
    "folders": dict(
        nargs="+", metavar="folder", help="tables that are laid out by date"
    ),
    # Inputs
    "--source": dict(required=True, help=_ADDRESS_HELP),
    "--captured": dict(required=True, help="Parquet file or folder of messages"),
    "--events": dict(
        required=True, help="Parquet file or folder of application events"
    ),
    "--archive": dict(required=True, help="Parquet file or folder of archive lines"),
    "--logs": dict(required=True, help="Parquet file or folder of log rows"),
    "--rules": dict(required=True, help="Parquet file or folder of pattern rules"),
    "--tickets": dict(help="Parquet file or folder of incident tickets"),
    "--data": dict(required=True, help="folder with the input tables"),
    "--learn-from": dict(
        help="log store that hourly-summary or new-templates starts from"
    ),
    # Outputs
    "--destination": dict(required=True, help=_ADDRESS_HELP),
    "--topic": dict(help=f"{_ADDRESS_HELP}; by default a folder below --output"),
    "--store": dict(required=True, help="folder of the log store"),
    "--history": dict(help="folder in which to keep hourly counts of the deleted rows"),
    "--model": dict(required=True, help="folder of the learned model"),
    "--output": dict(required=True, help="folder for the results"),
    "--save": dict(
        help="new folder for the result as Parquet; else its first rows are shown"
    ),
    "--console": dict(action="store_true", help="also print what is produced"),
    "--console-rows": dict(
        type=int, help="print no more rows than this of each micro-batch"
    ),
    # Streams
    "--progress": dict(
        required=True, help="folder in which the stream keeps its position"
    ),
    "--follow": dict(
        type=float, metavar="SECONDS", help="never end; look for input this often"
    ),
    "--batch-limit": dict(
        type=int, help="most Kafka messages, or files, in a micro-batch"
    ),
    "--grace": dict(
        type=int, metavar="SECONDS", help="wait no longer for lagging partitions"
    ),
    "--partitions": dict(
        type=int, help="of the topic; go on as soon as all have caught up"
    ),
    "--strict": dict(action="store_true", help="fail on the first rejected message"),
    # Alert rules
    "--threshold": dict(
        type=int, default=AlertRule.threshold, help="default: %(default)s"
    ),
    "--window": dict(
        type=int, default=AlertRule.window_seconds, help="default: %(default)s s"
    ),
    "--poll": dict(type=int, default=MINUTE, help="interval; default: %(default)s s"),
    "--resolve-below": dict(
        type=int, default=5, help="count under which a firing alert resolves"
    ),
    "--bursts": dict(
        action="store_true", help="alert on many matches within the window only"
    ),
    # Times
    "--now": dict(
        type=utc, help="ISO time, UTC unless it has an offset; by default the present"
    ),
    "--since": dict(type=utc, help="ISO time; earlier days of the store are not read"),
    "--as-of": dict(
        type=utc, help="ISO time, for a job that has a now or a learning cutoff"
    ),
    "--retention": dict(
        type=float, default=24, metavar="HOURS", help="default: %(default)s"
    ),
    "--keep": dict(
        type=float, metavar="HOURS", help="drop days of the store once this old"
    ),
    # Databases
    "--url": dict(
        required=True, help=f"JDBC address; the password is in ${PASSWORD_ENV_VAR}"
    ),
    "--jdbc": dict(
        action="append", default=[], metavar="OPTION=VALUE", help="such as user=logs"
    ),
    "--connections": dict(
        type=int, default=Database.connections, help="most at a time"
    ),
    "--table": dict(default="all_logs", help="default: %(default)s"),
    "--time-column": dict(default="log_ts", help="default: %(default)s"),
    "--no-index": dict(
        action="store_true", help="do not add an index on the time column"
    ),
    # Filters
    "--any-of": dict(
        action="append", nargs="+", default=[], metavar="WORD", help="repeatable"
    ),
    "--none-of": dict(nargs="+", default=[], metavar="WORD"),
    "--where": dict(default="true", metavar="SQL", help="condition on the rows"),
}
STREAM_OPTIONS = ("--source", "--progress", "--follow", "--batch-limit")
ORDERING_OPTIONS = ("--grace", "--partitions")
CONSOLE_OPTIONS = ("--console", "--console-rows")
ALERT_RULE_OPTIONS = ("--threshold", "--window")
RETENTION_OPTIONS = ("--now", "--retention")
DATABASE_OPTIONS = (
    "--url",
    "--jdbc",
    "--connections",
    "--table",
    "--time-column",
    "--no-index",
)


class Command(NamedTuple):
    """A subcommand. Its function takes the session, if it needs one, and the parsed options."""

    name: str
    help: str
    options: Sequence[str]
    function: Callable[..., None]
    needs_spark: bool


def command(
    *options: str, name: str = "", needs_spark: bool = True
) -> Callable[..., Command]:
    """Make a function a `Command` with the given keys of `OPTIONS`, named after it by default."""

    def describe(function: Callable[..., None]) -> Command:
        own_name = function.__name__.replace("_", "-")
        return Command(
            name or own_name, function.__doc__, options, function, needs_spark
        )

    return describe


def get_alert_rule(args: Namespace) -> AlertRule:
    return AlertRule(args.threshold, args.window)


def get_console(args: Namespace) -> Console | None:
    return Console(args.console_rows) if args.console else None


def get_current_time(args: Namespace) -> datetime:
    return args.now or datetime.now(timezone.utc)


def get_retention(args: Namespace) -> timedelta:
    return timedelta(hours=args.retention)


def get_database_table(spark: SparkSession, args: Namespace) -> DatabaseLogTable:
    options = dict(option.split("=", 1) for option in args.jdbc)
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    database = Database(args.url, options, args.connections, indexed=not args.no_index)
    return DatabaseLogTable(spark, database, args.table, args.time_column)


def read_with_table_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Parquet files with the columns of one of the input tables."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def deliver(result: DataFrame, args: Namespace) -> None:
    """Write a result to `--save`, or else show its first rows."""
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=100)
