"""Incident detection and early warning models, trained on historical logs and tickets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import timestamp_lit, add_seconds, utc
from tripline.operators.joins import salted_join
from tripline.operators.records import read_records
from tripline.plans.learning.minutes import (
    COUNTS,
    MinuteClassifier,
    count_by_minute_and_template,
    count_by_minute,
    with_features,
    with_label,
)
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize

TRAINING_CUTOFF = utc("2025-06-09")
LEAD_SECONDS = 900

# Smoothing pseudocount: each template gets this many extra minutes at the base rate.
_PRIOR_MINUTES = 10


def _ticket_spans(incidents: DataFrame) -> DataFrame:
    return incidents.select("opened_at", "closed_at").toDF("since", "until")


def _lead_spans(incidents: DataFrame, lead_seconds: int) -> DataFrame:
    return incidents.select(add_seconds("opened_at", -lead_seconds), "opened_at").toDF(
        "since", "until"
    )


def _before(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    return df.where(F.col(time_col) < timestamp_lit(cutoff))


class IncidentDetector(MinuteClassifier):
    """Detects ongoing incidents from recent record, warning and error counts."""

    @classmethod
    def learn(
        cls, history: DataFrame, incidents: DataFrame, cutoff: datetime
    ) -> IncidentDetector:
        """Train on the stored logs and tickets that predate `cutoff`."""
        features = with_features(
            count_by_minute(_before(history, "log_ts", cutoff), "log_ts")
        )
        return cls.fit(
            with_label(features, _ticket_spans(_before(incidents, "opened_at", cutoff)))
        )

    def score_counts(self, minute_counts: DataFrame) -> DataFrame:
        """Return `minute`, `records` and `score` for each row produced by `count_by_minute`."""
        return with_features(minute_counts).select(
            "minute", "records", self.probability().alias("score")
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Score each minute in which `records` arrived."""
        return self.score_counts(count_by_minute(records, "arrived_at"))


def score_incident_minutes(
    history: DataFrame, incidents: DataFrame, records: DataFrame, learn_before: datetime
) -> DataFrame:
    """Backtest an `IncidentDetector` on `records`, returning each minute's score and label."""
    scores = IncidentDetector.learn(history, incidents, learn_before).predict(records)
    return with_label(scores, _ticket_spans(incidents)).selectExpr(
        "minute AS arrival_minute", "records", "label AS in_incident", "score"
    )


def incident_minute_scores(
    spark: SparkSession, data_dir: str, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on stored logs and past tickets, then score every minute of the topic.

    Returns each `arrival_minute` with its `records`, the probability `score`, and the ground-truth
    label `in_incident`, derived from tickets for evaluation.
    """
    history, incidents = (
        read_table(spark, data_dir, name) for name in ("all_logs", "incidents")
    )
    return score_incident_minutes(
        history, incidents, read_records(spark, data_dir), learn_before
    )


def _learn_precursors(counts: DataFrame, lead_spans: DataFrame) -> DataFrame:
    """Compute the precursor score (`omen`) of each template with a lift above 1.

    Lift is the smoothed rate at which a template's minutes fall in `lead_spans`, relative to the
    base rate. The score is the squared log of the lift.
    """
    labels = with_label(counts.select("minute").distinct(), lead_spans)
    base_rate = labels.agg(F.avg(F.col("label").cast("double"))).first()[0] or 1.0
    lift = (F.count_if("label") / base_rate + _PRIOR_MINUTES) / (
        F.count("*") + _PRIOR_MINUTES
    )
    score = F.pow(F.log(F.greatest(lift, F.lit(1.0))), 2).alias("omen")
    return (
        salted_join(counts, labels, ["minute"])
        .groupBy("template")
        .agg(score)
        .where("omen > 0")
    )


def _build_precursor_features(counts: DataFrame, precursors: DataFrame) -> DataFrame:
    """Build per-minute features from the counts and the maximum precursor score."""
    minute_signals = (
        counts.join(precursors, "template", "left")
        .groupBy("minute")
        .agg(*(F.sum(name).alias(name) for name in COUNTS), F.max("omen").alias("omen"))
    )
    return with_features(minute_signals.fillna({"omen": 0}), [*COUNTS, "omen"])


@dataclass(frozen=True)
class EarlyWarning:
    """Predicts from log counts and message text whether a ticket is about to open.

    `omens` holds the precursor score of each template that tends to precede tickets. It is joined
    as a DataFrame rather than collected because the number of templates is unbounded.
    """

    omens: DataFrame
    classifier: MinuteClassifier

    @classmethod
    def learn(
        cls,
        history: DataFrame,
        incidents: DataFrame,
        cutoff: datetime,
        lead_seconds: int = LEAD_SECONDS,
    ) -> EarlyWarning:
        """Train on the stored logs and tickets that predate `cutoff`."""
        lead_spans = _lead_spans(_before(incidents, "opened_at", cutoff), lead_seconds)
        counts = materialize(
            count_by_minute_and_template(_before(history, "log_ts", cutoff), "log_ts")
        )
        precursors = materialize(_learn_precursors(counts, lead_spans))
        return cls(
            precursors,
            MinuteClassifier.fit(
                with_label(_build_precursor_features(counts, precursors), lead_spans)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EarlyWarning:
        """Load a model written by `save`."""
        classifier = MinuteClassifier.load(spark, f"{path}/classifier")
        return cls(spark.read.parquet(f"{path}/omens"), classifier)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.omens.write.parquet(f"{path}/omens")
        self.classifier.save(spark, f"{path}/classifier")

    def predict(self, records: DataFrame) -> DataFrame:
        """Return a `score` for each `minute` in which `records` arrived."""
        features = _build_precursor_features(
            count_by_minute_and_template(records, "arrived_at"), self.omens
        )
        return features.select("minute", self.classifier.probability().alias("score"))


def warn_of_incidents(
    history: DataFrame,
    incidents: DataFrame,
    records: DataFrame,
    learn_before: datetime,
    lead_seconds: int = LEAD_SECONDS,
) -> DataFrame:
    """Backtest an `EarlyWarning` on `records`, returning each minute's score and label."""
    scores = EarlyWarning.learn(history, incidents, learn_before, lead_seconds).predict(
        records
    )
    return with_label(scores, _lead_spans(incidents, lead_seconds)).selectExpr(
        "minute AS arrival_minute", "label AS incident_ahead", "score"
    )


def incident_early_warning(
    spark: SparkSession, data_dir: str, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Learn precursor messages and predict incidents up to fifteen minutes ahead on the topic.

    Returns each `arrival_minute` with the probability `score` and, for evaluation, the ground-truth
    label `incident_ahead`: whether a ticket opened within that lead time.
    """
    history, incidents = (
        read_table(spark, data_dir, name) for name in ("all_logs", "incidents")
    )
    return warn_of_incidents(
        history, incidents, read_records(spark, data_dir), learn_before
    )
