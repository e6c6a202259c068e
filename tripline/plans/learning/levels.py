"""Predict the log level from message text, for records with a missing or unrecognized level."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import ERROR, INFO, WARNING
from tripline.operators.records import read_records
from tripline.sources.datasets import read_table
from tripline.sources.scratch import materialize

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 1 << 15
_LEVELS = [INFO, WARNING, ERROR]
_PRIOR_WEIGHT = 1e-6


def normalized_level() -> Column:
    """Return the uppercased level if it is INFO, WARNING or ERROR, otherwise null."""
    level = F.upper("log_level")
    return F.when(level.isin(_LEVELS), level)


def _words() -> Column:
    """Tokenize the full message into distinct lowercase words.

    Numbers are dropped because they carry little information about severity.
    """
    return F.array_distinct(
        F.regexp_extract_all(F.lower("message"), F.lit(r"\p{L}+"), 0)
    )


@dataclass(frozen=True)
class LevelModel:
    """A bag-of-words naive Bayes classifier. Predicts INFO if the training set is empty."""

    pipeline: PipelineModel

    @classmethod
    def learn(cls, logs: DataFrame) -> LevelModel:
        """Train on the rows that have a message and a valid level."""
        # Identical word sets are aggregated into one weighted example per label. Each level also
        # gets an empty example so that every class is present.
        priors = logs.sparkSession.range(len(_LEVELS), numPartitions=1).select(
            F.col("id").alias("label"),
            F.array().cast("array<string>").alias("words"),
            (_PRIOR_WEIGHT / (F.col("id") + 1)).alias("count"),
        )
        label = F.array_position(F.lit(_LEVELS), normalized_level()) - 1
        examples = (
            logs.select(label.alias("label"), "message")
            .dropna()
            .groupBy("label", _words().alias("words"))
            .count()
        )
        stages = [
            HashingTF(
                numFeatures=_NUM_FEATURES, inputCol="words", outputCol="features"
            ),
            NaiveBayes(
                weightCol="count", smoothing=0.1, rawPredictionCol="", probabilityCol=""
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(materialize(examples.unionByName(priors)))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LevelModel:
        """Load a model written by `save`."""
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.pipeline.write().session(spark).save(path)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add `predicted_level`, dropping records with a null message."""
        tokenized = records.dropna(subset="message").withColumn("words", _words())
        level = F.get(F.lit(_LEVELS), F.col("prediction").cast("int")).alias(
            "predicted_level"
        )
        return self.pipeline.transform(tokenized).select(*records.columns, level)


def infer_log_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a `LevelModel` on the stored logs and predict a level for each topic message.

    Returns `msg_id`, the `logged_level` (null if invalid), and the `predicted_level`, which depends
    only on the message text.
    """
    model = LevelModel.learn(read_table(spark, data_dir, "all_logs"))
    predictions = model.predict(read_records(spark, data_dir))
    return predictions.select(
        "msg_id", normalized_level().alias("logged_level"), "predicted_level"
    )
