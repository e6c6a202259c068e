"""Per-minute log counts, features and labels, and a classifier trained on them.

Features use only the current and earlier minutes, so a minute can be scored as soon as it ends.
The training set has one row per minute regardless of log volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tripline.functions.levels import WARNING, has_level, is_error
from tripline.functions.messages import mask_digits
from tripline.functions.times import MICROS_PER_SECOND, MINUTE, bucket_start
from tripline.operators.joins import join_intervals
from tripline.operators.series import with_blockwise_windows
from tripline.sources.scratch import materialize

COUNTS = ("records", "warnings", "errors")
SPAN_MINUTES = (1, 5, 15)

# Intercept magnitude for a constant prediction, used when all examples have the same label.
_MAX_LOGIT = 40.0


def _counts(row_filter: Column) -> list[Column]:
    conditions = (row_filter, row_filter & has_level(WARNING), row_filter & is_error())
    return [
        F.count_if(condition).alias(name) for condition, name in zip(conditions, COUNTS)
    ]


def count_by_minute(df: DataFrame, time_col: str) -> DataFrame:
    """Count records, warnings and errors per `minute` of `time_col`."""
    return df.groupBy(bucket_start(time_col, MINUTE).alias("minute")).agg(
        *_counts(F.lit(True))
    )


def count_by_minute_and_template(df: DataFrame, time_col: str) -> DataFrame:
    """Aggregate by minute and per-line `template`, counting each record only on its first line."""
    lines = F.posexplode_outer(F.split(mask_digits("message"), "\n"))
    return (
        df.select(time_col, "log_level", lines.alias("line_no", "template"))
        .groupBy(bucket_start(time_col, MINUTE).alias("minute"), "template")
        .agg(*_counts(F.coalesce("line_no", F.lit(0)) == 0))
    )


def with_features(df: DataFrame, signal_cols: Sequence[str] = COUNTS) -> DataFrame:
    """Add a `features` array with the log1p of each signal's sum over each trailing window."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        frames = [
            window.rangeBetween((1 - minutes) * MINUTE * MICROS_PER_SECOND, 0)
            for minutes in SPAN_MINUTES
        ]
        log_sums = [
            F.log1p(F.sum(signal).over(frame))
            for frame in frames
            for signal in signal_cols
        ]
        return {"features": F.array(*log_sums)}

    return with_blockwise_windows(
        df, "minute", max(SPAN_MINUTES) * MINUTE, build_features
    )


def with_label(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add a boolean `label` that is true if the minute starts in any [`since`, `until`) interval."""
    df = materialize(df)
    positives = (
        join_intervals(df.select("minute"), "minute", intervals, "since", "until")
        .where("minute < until")
        .groupBy("minute")
        .agg(F.lit(True).alias("label"))
    )
    return df.join(positives, "minute", "left").fillna({"label": False})


@dataclass(frozen=True)
class MinuteClassifier:
    """A logistic regression on `features`, applied as a plain column expression."""

    intercept: float
    weights: Sequence[float] = ()

    @classmethod
    def fit(cls, examples: DataFrame) -> MinuteClassifier:
        """Fit a classifier that predicts `label` from `features`."""
        examples = materialize(
            examples.select(F.col("label").cast("double"), "features")
        )
        positive_rate = examples.agg(F.avg("label")).first()[0] or 0.0
        if positive_rate in (0.0, 1.0):
            return cls(_MAX_LOGIT if positive_rate else -_MAX_LOGIT)
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=1e-3
        )
        model = regression.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        # Round the weights to remove floating-point noise from nondeterministic summation order.
        return cls(
            round(model.intercept, 5), [round(float(w), 5) for w in model.coefficients]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MinuteClassifier:
        """Load a classifier written by `save`."""
        return cls(**spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new directory."""
        weights = F.lit(list(self.weights)).cast("array<double>")
        params_df = spark.range(1, numPartitions=1).select(
            F.lit(self.intercept), weights
        )
        params_df.toDF("intercept", "weights").write.parquet(path)

    def probability(self) -> Column:
        """Return the positive-class probability given a row's `features`."""
        terms = (
            F.col("features")[index] * weight
            for index, weight in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
