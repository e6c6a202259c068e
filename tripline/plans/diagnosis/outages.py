"""Graph analysis of errors: outage correlation and root cause ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import is_error
from tripline.functions.messages import template
from tripline.functions.times import MICROS_PER_SECOND, micros_between
from tripline.functions.wire import may_be_error
from tripline.operators.graphs import connected_components, page_rank
from tripline.operators.joins import HotKeys, salted_join
from tripline.operators.records import read_records
from tripline.operators.sessions import to_spans, roll_up_spans, with_session_start
from tripline.operators.timeline import ARRIVAL_ORDER, Timeline
from tripline.sources.scratch import materialize


def _errors(records: DataFrame) -> DataFrame:
    errors = records.where(is_error())
    return errors.select("producer_id", template().alias("template"), *ARRIVAL_ORDER)


def find_outages(
    records: DataFrame, gap_seconds: int = 60, min_errors: int = 10
) -> DataFrame:
    """Group errors transitively linked by a shared producer or template within `gap_seconds`.

    To avoid a pairwise self-join, errors are sessionized by producer and separately by template.
    Each error is an edge between its two sessions, and outages are the connected components.
    """
    keys = ["producer_id", "template"]
    all_keys_null = F.isnull("producer_id") & F.isnull("template")
    errors = _errors(records).withColumn(
        "loner", F.when(all_keys_null, F.col("msg_id"))
    )
    min_msg_id = F.min("msg_id").alias("msg_id")
    error_count = F.count("*").alias("errors")
    error_spans = materialize(
        to_spans(
            errors, [*keys, "loner"], "arrived_at", gap_seconds, min_msg_id, error_count
        )
    )
    # A session's ID is one of its `msg_id`s. Collisions are safe: both sessions contain that error.
    edges = error_spans
    for key in keys:
        key_spans = roll_up_spans(error_spans.dropna(subset=key), [key], min_msg_id)
        sessions = with_session_start(
            key_spans, [key], gap_seconds, {f"{key}_run": "msg_id"}
        )
        sessions = sessions.select(key, "bucket", f"{key}_run")
        edges = HotKeys(error_spans, [key, "bucket"]).join(edges, sessions, "left")
    edges = materialize(
        edges.withColumn("a", F.coalesce("producer_id_run", "template_run", "msg_id"))
        .withColumn("b", F.coalesce("template_run", "a"))
        .select("a", "b", *keys, "msg_id", "first_at", "last_at", "errors")
    )
    components = connected_components(edges)
    return (
        salted_join(edges, components.withColumnRenamed("node", "a"), ["a"], "left")
        .groupBy(F.coalesce("component", "a").alias("outage"))
        .agg(
            F.min("msg_id").alias("outage_id"),
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("errors").alias("errors"),
            F.count_distinct("producer_id").alias("producers"),
            F.count_distinct("template").alias("templates"),
        )
        .where(F.col("errors") >= min_errors)
        .drop("outage")
    )


def correlate_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the topic's errors into outages by shared producer or template.

    Errors are linked if they share either within a minute. Returns each outage of ten errors or
    more: `outage_id` (its minimum `msg_id`), `started_at`, `ended_at`, `errors`, `producers` and
    `templates`.
    """
    return find_outages(read_records(spark, data_dir, only=may_be_error()))


def rank_root_causes(
    records: DataFrame, gap_seconds: int = 60, iterations: int = 20
) -> DataFrame:
    """Run PageRank on templates, with an edge from each error to its producer's previous error."""
    errors = materialize(_errors(records).dropna())
    within_gap = (
        micros_between("earlier.arrived_at", "arrived_at")
        <= gap_seconds * MICROS_PER_SECOND
    )
    edges = materialize(
        Timeline(errors, ["producer_id"])
        .preceding(
            errors.withColumn("error", F.struct("template", "arrived_at")), "error"
        )
        .withColumn("earlier", F.get("preceding", 0))
        .where(within_gap & (F.col("error.template") != F.col("earlier.template")))
        .groupBy(
            F.col("error.template").alias("source"),
            F.col("earlier.template").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("followers")
    )
    return (
        page_rank(edges, iterations)
        .join(in_degrees, "node", "left")
        .selectExpr("node AS template", "coalesce(followers, 0) AS followers", "score")
    )


def root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's error templates by how often chains of other errors trace back to them.

    Returns each `template` that precedes or follows another within a minute, its weighted
    in-degree (`followers`), and its PageRank `score`. Scores sum to 1.
    """
    return rank_root_causes(read_records(spark, data_dir, only=may_be_error()))
