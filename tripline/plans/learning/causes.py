"""Suggest the cause of a new incident from the errors and warnings around its opening time.

Uses nearest-centroid classification with cosine similarity (Rocchio, 1971). Each ticket is a TF-IDF
vector of templates, and each cause is the sum of its past tickets' vectors. The vectors are stored
as DataFrames and applied through joins, never collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import WARNING, has_level, is_error
from tripline.functions.messages import template
from tripline.functions.times import bucket_number, timestamp_lit, add_seconds
from tripline.operators.joins import join_intervals, salted_join
from tripline.operators.records import parse_messages
from tripline.plans.learning.incidents import TRAINING_CUTOFF
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize

# Tickets are opened manually, so an incident may start shortly before `opened_at`.
_BEFORE_SECONDS, _AFTER_SECONDS = 300, 900


def _extract_problem_templates(logs: DataFrame) -> DataFrame:
    problem_logs = logs.where(is_error() | has_level(WARNING)).dropna(subset="message")
    return problem_logs.withColumn("template", F.xxhash64(template()))


def _join_near_ticket_open(
    df: DataFrame, time_col: str, tickets: DataFrame
) -> DataFrame:
    """Range join `df` on `time_col` to the window around each distinct `opened_at`."""
    bounds = {
        "since": add_seconds("opened_at", -_BEFORE_SECONDS),
        "until": add_seconds("opened_at", _AFTER_SECONDS),
    }
    intervals = tickets.select("opened_at").distinct().withColumns(bounds)
    return join_intervals(df, time_col, materialize(intervals), "since", "until")


def _compute_template_weights(
    problem_logs: DataFrame, idf_weights: DataFrame
) -> DataFrame:
    """Compute the TF-IDF `weight` per `opened_at` and `template`, dropping unseen templates."""
    counts = materialize(problem_logs.groupBy("opened_at", "template").count())
    counts_with_idf = salted_join(counts, idf_weights, ["template"])
    return counts_with_idf.selectExpr(
        "opened_at", "template", "log1p(count) * rarity AS weight"
    )


def _normalize_vectors(vectors: DataFrame, key_col: str) -> DataFrame:
    vectors = materialize(vectors)
    norms = vectors.groupBy(key_col).agg(F.expr("sqrt(sum(weight * weight)) AS length"))
    with_norms = salted_join(vectors, norms, [key_col])
    return with_norms.selectExpr(key_col, "template", "weight / length AS weight")


@dataclass(frozen=True)
class RootCauseModel:
    """Nearest-centroid classifier for incident causes.

    `rarities` holds each template's IDF, `profiles` holds each cause's centroid, and `commonest`
    is the most frequent cause, used as a fallback.
    """

    rarities: DataFrame
    profiles: DataFrame
    commonest: str | None

    @classmethod
    def learn(
        cls, logs: DataFrame, incidents: DataFrame, cutoff: datetime
    ) -> RootCauseModel:
        """Train on the logs and the tickets with a known cause that predate `cutoff`."""
        tickets = incidents.where(F.col("opened_at") < timestamp_lit(cutoff)).dropna(
            subset="cause"
        )
        problem_logs = _extract_problem_templates(
            logs.where(F.col("log_ts") < timestamp_lit(cutoff))
        )
        problem_logs = materialize(problem_logs.select("log_ts", "template"))
        bucket_count = F.count_distinct(bucket_number("log_ts", _AFTER_SECONDS))
        idf = F.log(
            (problem_logs.agg(bucket_count).first()[0] + 1) / bucket_count
        ).alias("rarity")
        idf_weights = materialize(problem_logs.groupBy("template").agg(idf))
        vectors = _compute_template_weights(
            _join_near_ticket_open(problem_logs, "log_ts", tickets), idf_weights
        )
        centroids = (
            _normalize_vectors(vectors, "opened_at")
            .join(tickets.groupBy("opened_at", "cause").count(), "opened_at")
            .groupBy("cause", "template")
            .agg(F.expr("sum(weight * count) AS weight"))
        )
        (most_frequent_cause,) = tickets.agg(
            F.mode("cause", deterministic=True)
        ).first()
        return cls(
            idf_weights,
            materialize(_normalize_vectors(centroids, "cause")),
            most_frequent_cause,
        )

    def suggest(self, tickets: DataFrame, messages: DataFrame) -> DataFrame:
        """Add `suggested_cause`: the nearest cause, or the most frequent if no template matches."""
        nearby_messages = _join_near_ticket_open(
            messages.select("arrived_at", "payload"), "arrived_at", tickets
        )
        vectors = materialize(
            _compute_template_weights(
                _extract_problem_templates(parse_messages(nearby_messages)),
                self.rarities,
            )
        )
        nearest_causes = (
            salted_join(
                vectors,
                self.profiles.withColumnRenamed("weight", "typical"),
                ["template"],
            )
            .groupBy("opened_at", "cause")
            .agg(F.expr("round(sum(weight * typical), 9) AS likeness"))
            .groupBy("opened_at")
            .agg(F.expr("min_by(cause, struct(-likeness, cause)) AS nearest"))
        )
        suggestion = F.coalesce("nearest", F.lit(self.commonest)).alias(
            "suggested_cause"
        )
        return tickets.join(nearest_causes, "opened_at", "left").select(
            *tickets.columns, suggestion
        )


def suggest_incident_causes(
    spark: SparkSession, data_dir: str, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a `RootCauseModel` on the stored logs and suggest a cause for each new ticket.

    Ignores messages that arrived more than fifteen minutes after the ticket opened. Returns
    `incident_id`, the recorded `cause`, and the `suggested_cause`, which is null only if no
    training ticket has a cause.
    """
    incidents = read_table(spark, data_dir, "incidents")
    model = RootCauseModel.learn(
        read_table(spark, data_dir, "all_logs"), incidents, learn_before
    )
    new_incidents = incidents.where(F.col("opened_at") >= timestamp_lit(learn_before))
    suggestions = model.suggest(new_incidents, read_table(spark, data_dir, "log_topic"))
    return suggestions.select("incident_id", "cause", "suggested_cause")
