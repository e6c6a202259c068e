"""Analysis commands: run jobs, search logs, inspect tables, and train or apply models."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime
from inspect import getdoc, signature

from pyspark.sql import SparkSession

from tripline import jobs
from tripline.cli.options import (
    CONSOLE_OPTIONS,
    MODELS,
    ALERT_RULE_OPTIONS,
    command,
    get_console,
    deliver,
    get_current_time,
    read_with_table_schema,
    get_alert_rule,
)
from tripline.plans.learning.levels import LevelModel
from tripline.plans.reports import messages
from tripline.plans.reports.transcript import Transcript
from tripline.sources.store import LogStore
from tripline.sources.table import open_table
from tripline.streaming.runner import to_records


@command("names", name="jobs", needs_spark=False)
def describe_jobs(args: Namespace) -> None:
    """List all jobs, or print the full description of the named jobs."""
    if unknown_jobs := set(args.names) - set(jobs.__all__):
        raise SystemExit(f"there is no job {', '.join(sorted(unknown_jobs))}")
    for name in args.names or jobs.__all__:
        doc = getdoc(getattr(jobs, name))
        print(f"{name}: {doc if args.names else doc.splitlines()[0]}")


@command("job", "--data", "--as-of", "--save")
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job on the tables in a data directory."""
    job = getattr(jobs, args.job)
    time_params = [
        p.name
        for p in signature(job).parameters.values()
        if isinstance(p.default, datetime)
    ]
    if args.as_of and not time_params:
        raise SystemExit(f"{args.job} does not depend on a time")
    deliver(
        job(spark, args.data, **({time_params[0]: args.as_of} if args.as_of else {})),
        args,
    )


@command("folder", "--where", "--save")
def show(spark: SparkSession, args: Namespace) -> None:
    """Show or save the rows of any command's output table, with an optional filter."""
    deliver(open_table(spark, args.folder).read().where(args.where), args)


@command("--store", "--any-of", "--none-of", "--since", "--save")
def search(spark: SparkSession, args: Namespace) -> None:
    """Search stored log messages by keyword."""
    logs_df = LogStore(spark, args.store).logs_since(args.since)
    deliver(messages.search(logs_df, args.any_of, args.none_of), args)


@command("--captured", "--events", "--output", *ALERT_RULE_OPTIONS, *CONSOLE_OPTIONS)
def transcript(spark: SparkSession, args: Namespace) -> None:
    """Record the console output of the alerter, processor and publisher for the given inputs."""
    recorder = Transcript(spark, args.output)
    topic_df = read_with_table_schema(spark, args.captured, "log_topic")
    recorder.record(
        topic_df,
        read_with_table_schema(spark, args.events, "app_events"),
        get_alert_rule(args),
    )
    if console := get_console(args):
        recorder.show(console)


@command("kind", "--store", "--tickets", "--now", "--model")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the log store and save it to a new directory."""
    logs_df = LogStore(spark, args.store).logs()
    model_cls = MODELS[args.kind]
    if model_cls is LevelModel:
        model = model_cls.learn(logs_df)
    elif args.tickets:
        model = model_cls.learn(
            logs_df,
            read_with_table_schema(spark, args.tickets, "incidents"),
            get_current_time(args),
        )
    else:
        raise SystemExit(f"{args.kind} needs --tickets to learn from")
    model.save(spark, args.model)


@command("kind", "--model", "--captured", "--save")
def predict(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to a captured topic."""
    records_df = to_records(read_with_table_schema(spark, args.captured, "log_topic"))
    deliver(MODELS[args.kind].load(spark, args.model).predict(records_df), args)
