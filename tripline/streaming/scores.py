"""Score each minute of the stream with a trained incident model."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import (
    DAY,
    timestamp_lit_from_micros,
    bucket_start,
    from_epoch_micros,
    timestamp_lit,
)
from tripline.plans.learning.incidents import TRAINING_CUTOFF, IncidentDetector
from tripline.plans.learning.minutes import SPAN_MINUTES, count_by_minute
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize_with_metrics, new_scratch_path
from tripline.sources.table import Step, Table, partition_by_date
from tripline.streaming.runner import process_available, stream_records


class IncidentScores:
    """Maintains per-minute `counts` and `scores` by arrival time.

    A record affects the score of its own minute and of the minutes shortly after it. Each
    micro-batch is therefore added to the counts, and all minutes from its earliest date onward are
    rescored.
    """

    def __init__(self, spark: SparkSession, path: str, detector: IncidentDetector):
        counts_schema = (
            "minute timestamp, records bigint, warnings bigint, errors bigint"
        )
        scores_schema = "arrival_minute timestamp, records bigint, score double"
        self.counts = Table(
            spark, f"{path}/counts", counts_schema, partition_by_date("minute")
        )
        self.scores = Table(
            spark, f"{path}/scores", scores_schema, partition_by_date("arrival_minute")
        )
        self._detector = detector

    def process(self, records: DataFrame, step: Step) -> None:
        """Add a micro-batch to the counts and recompute the affected scores."""
        if self.scores.has(step):
            return
        batch_counts, (first_day_us,) = materialize_with_metrics(
            count_by_minute(records, "arrived_at"),
            F.min(F.unix_micros(bucket_start("minute", DAY))),
        )
        if first_day_us is None:
            return
        self.counts.add_counts(batch_counts, ["minute"], step)
        rescore_from = timestamp_lit_from_micros(first_day_us)
        minute = F.col("minute")
        lookback_start = from_epoch_micros(first_day_us) - timedelta(
            minutes=max(SPAN_MINUTES)
        )
        counts = self.counts.read(self.counts.days_from(lookback_start)).where(
            minute >= timestamp_lit(lookback_start)
        )
        scores = self._detector.score_counts(counts).where(minute >= rescore_from)
        scores = scores.withColumnRenamed("minute", "arrival_minute")
        self.scores.merge(scores, lambda _, incoming: incoming, step)

    def read(self) -> DataFrame:
        """Return the score of every minute so far, including the current incomplete minute."""
        return self.scores.read()


def stream_incident_scores(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train an incident detector, then stream the topic and maintain per-minute scores.

    Returns `arrival_minute`, `records` and `score`. The final values match those of
    `incident_minute_scores`.
    """
    history, incidents = (
        read_table(spark, data_dir, name) for name in ("all_logs", "incidents")
    )
    detector = IncidentDetector.learn(history, incidents, training_cutoff)
    scores = IncidentScores(spark, new_scratch_path(spark), detector)
    process_available(stream_records(spark, data_dir), scores.process)
    return scores.read()
