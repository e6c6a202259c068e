"""Tests that range-partitioned windows match native Spark windows and stay balanced under skew."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import row_multiset
from tripline.operators.timeline import Timeline

ORDER, SLICES = ["time", "id"], 64


@pytest.fixture(scope="module", params=[30, 3_000])
def rows(request, spark):
    """Return rows with nullable keys, skewed toward one key and one time value.

    With 30 rows, most slices contain a single row.
    """
    rng = Random(request.param)
    values = [
        (rng.choice(["hot", "hot", None, f"key {id % 40}"]), time, id, id % 5 - 1)
        for id in rng.sample(range(-5_000, 5_000), request.param)
        for time in [rng.choice([7, id % 90])]
    ]
    return spark.createDataFrame(
        values, "key string, time bigint, id bigint, value bigint"
    ).cache()


@pytest.fixture(params=[[], ["key"]], ids=["whole", "by key"])
def keys(request):
    return request.param


def test_running_sums_match_window_sum(rows, keys):
    expected_sum = F.sum("value").over(Window.partitionBy(*keys).orderBy(*ORDER))
    actual_df = Timeline(rows, keys, ORDER, SLICES).running_sums(rows, ["value"])
    assert row_multiset(actual_df.select("id", "value")) == row_multiset(
        rows.select("id", expected_sum)
    )


def test_preceding_matches_window_lag(rows, keys):
    window_spec = Window.partitionBy(*keys).orderBy(*ORDER)
    expected_lags = [F.lag("id", offset).over(window_spec) for offset in (1, 2, 3)]
    actual_df = Timeline(rows, keys, ORDER, SLICES).preceding(rows, "id", 3)
    actual_lags = [F.get("preceding", index) for index in range(3)]
    assert row_multiset(actual_df.select("id", *actual_lags)) == row_multiset(
        rows.select("id", *expected_lags)
    )


def test_middle_rows_match_window_median(rows, keys):
    window_spec = Window.partitionBy(*keys)
    is_middle = F.row_number().over(window_spec.orderBy(*ORDER)) == F.ceil(
        F.count("*").over(window_spec) / 2
    )
    expected_df = rows.withColumn("is_middle", is_middle).where("is_middle")
    actual_df = Timeline(rows, keys, ORDER, SLICES).middle_rows(rows)
    assert row_multiset(actual_df.select("id")) == row_multiset(
        expected_df.select("id")
    )


def test_running_sums_are_independent_of_range_boundaries(rows):
    full_timeline, subset_timeline = (
        Timeline(sample, ["key"], ORDER) for sample in (rows, rows.where("id > 4000"))
    )
    assert row_multiset(
        full_timeline.running_sums(rows, ["value"]).select("id", "value")
    ) == row_multiset(
        subset_timeline.running_sums(rows, ["value"]).select("id", "value")
    )


def test_rows_with_same_key_and_time_are_spread_across_partitions(spark):
    df = spark.range(100_000).selectExpr("id", "1 AS key", "7 AS time", "1 AS value")
    sums_df = Timeline(df, ["key"], ORDER, SLICES).running_sums(df, ["value"])
    partition_sizes = sums_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 5_000


def test_partition_count_scales_with_row_count(spark):
    num_rows = 1_000_000 * (spark.sparkContext.defaultParallelism + 13)
    df = spark.range(num_rows).selectExpr("id", "7 AS time", "1 AS value")
    sample_df = df.where("id % 1000 = 0")
    sums_df = Timeline(df, order=ORDER).running_sums(sample_df, ["value"])
    partition_sizes = [
        count
        for _, count in row_multiset(sums_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == num_rows // 1_000_000 and max(partition_sizes) < 1_300
    )
    assert sums_df.where("value != id / 1000 + 1").isEmpty()
