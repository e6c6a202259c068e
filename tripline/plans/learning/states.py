"""Identify typical operating states by clustering time windows on their log composition."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.levels import WARNING, has_level, is_error
from tripline.functions.times import bucket_start
from tripline.sources.datasets import read_table
from tripline.sources.scratch import checkpoint

# A few partitions suffice: a day has only 288 five-minute windows regardless of log volume.
_PARTITIONS = 8


def cluster_windows(
    logs: DataFrame, window_seconds: int = 300, num_clusters: int = 5
) -> DataFrame:
    """Cluster windows with k-means on their shares of error, warning, payment and activity logs."""
    conditions = {
        "error_share": is_error(),
        "warning_share": has_level(WARNING),
        "payment_share": F.col("log_type").eqNullSafe("payment"),
        "activity_share": F.col("log_type").eqNullSafe("user_activity"),
    }
    # Fixed partitioning and sort order make the seeded centroid initialization deterministic.
    windows = checkpoint(
        logs.dropna(subset="log_ts")
        .groupBy(bucket_start("log_ts", window_seconds).alias("window_start"))
        .agg(
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in conditions.items()
            )
        )
        .repartition(_PARTITIONS, "window_start")
        .sortWithinPartitions("window_start")
    )
    if windows.isEmpty():
        return windows.withColumn("state_id", F.lit(0))
    features = windows.withColumn("features", array_to_vector(F.array(*conditions)))
    model = KMeans(k=num_clusters, seed=0, maxIter=200, predictionCol="state_id").fit(
        features
    )
    return model.transform(features).drop("features")


def cluster_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the five-minute windows of the stored logs into five operating states.

    Returns each `window_start` with its `error_share`, `warning_share`, `payment_share` and
    `activity_share`, and the `state_id` of its cluster. Results are deterministic across runs.
    """
    return cluster_windows(read_table(spark, data_dir, "all_logs"))
